from pyspark.sql import functions as F

from tidemark.workspace import drop_stored, new_run_folder, stored_table


def _shuffles(spark) -> int:
    """Shuffles whose files are on disk."""
    return spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses().size()


def test_a_stored_table_leaves_no_shuffle_files(spark):
    path, before = new_run_folder(spark, "stored"), _shuffles(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert stored_table(counts, path).count() == 7
    assert _shuffles(spark) <= before + 1  # the count above has one of its own
    before = _shuffles(spark)
    stored_table(counts.repartition(3, "k"), f"{path}-again")
    assert _shuffles(spark) <= before
    drop_stored(spark, path)
    assert not spark._jvm.org.apache.hadoop.fs.FileSystem.get(spark._jsc.hadoopConfiguration()).exists(
        spark._jvm.org.apache.hadoop.fs.Path(path)
    )
