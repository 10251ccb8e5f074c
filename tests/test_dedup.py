from pyspark.sql import functions as F

from tidemark.operators import dedup
from tidemark.operators.dedup import first_per_key, last_per_key
from tidemark.workspace import new_run_folder


def test_rows_move_before_they_are_sorted(spark):
    rows = spark.range(100).select((F.col("id") % 40).alias("k"), (F.col("id") % 3).alias("j"), F.col("id").alias("at"))
    known = first_per_key(rows.where("k is not null and j is not null"), ["k", "j"], ["at"])
    plan = known._jdf.queryExecution().sparkPlan().toString()
    first_branch = plan[plan.index("Union"):].split("\n:- ")[-1].split("\n+- ")[0]
    assert first_branch.index("WindowGroupLimit") < first_branch.index("REPARTITION_BY_COL")


def test_null_parts_of_keys_are_equal(spark):
    rows = spark.createDataFrame(
        [(1, 1, 5), (1, 1, 3), (None, 1, 9), (None, 1, 2), (None, None, 4), (None, None, 6), (1, None, 7)], "k int, j int, at int"
    )
    first = {tuple(r) for r in first_per_key(rows, ["k", "j"], ["at"]).collect()}
    last = {tuple(r) for r in last_per_key(rows, ["k", "j"], ["at"]).collect()}
    assert first == {(1, 1, 3), (None, 1, 2), (None, None, 4), (1, None, 7)}
    assert last == {(1, 1, 5), (None, 1, 9), (None, None, 6), (1, None, 7)}


def test_larger_tables_are_sorted_by_more_tasks(spark, monkeypatch):
    path = new_run_folder(spark, "dedup_tasks")
    spark.range(5000).select((F.col("id") % 3000).alias("k"), F.col("id").alias("at")).write.parquet(path)
    rows = spark.read.parquet(path)
    tasks = lambda: first_per_key(rows, ["k"], ["at"])._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [k#" in tasks() and dedup.tasks_for(rows) is None
    monkeypatch.setattr(dedup, "TASK_BYTES", 1000)
    assert dedup.tasks_for(rows) > 20 and f", {dedup.tasks_for(rows)}" in tasks()
    assert dedup.tasks_for(rows.crossJoin(rows).crossJoin(rows).crossJoin(rows)) is None  # no usable estimate
    assert sorted(r["at"] for r in first_per_key(rows, ["k"], ["at"]).collect()) == list(range(3000))
