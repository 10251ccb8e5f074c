from tidemark.plans.quality import write_checked
from tidemark.workspace import new_run_folder


def test_valid_and_rejected_rows_are_written_apart(spark):
    rows, folder = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string"), new_run_folder(spark, "checked")
    valid, rejected = write_checked(rows, [("no_key", rows["k"].isNull())], folder)
    assert [tuple(r) for r in valid.collect()] == [(1, "a")]
    assert [tuple(r) for r in rejected.collect()] == [(None, "b", "no_key")]
    assert spark.read.parquet(f"{folder}/valid").count() == 1
