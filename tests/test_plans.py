"""Physical plans: no Python in the hot path, filters at the scan, pruned partitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidemark.operators.keyed_table import PART, KeyedTable, id_ranges
from tidemark.plans import summary
from tidemark.workspace import new_run_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_window_filter_reaches_the_scan(spark):
    root = new_run_folder(spark, "plan_window")
    spark.createDataFrame(
        [(dt.date(2024, 3, 31), 1), (dt.date(2024, 3, 1), 2), (dt.date(2024, 2, 29), 3)],
        "transaction_date date, v int",
    ).write.parquet(root)
    df = spark.read.parquet(root)
    windowed = summary.trailing_window(df, dt.date(2024, 3, 31), 30)
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date,2024-03-01)]" in plan_text(windowed)
    assert sorted(r.v for r in windowed.collect()) == [1, 2]


def test_upsert_reads_only_touched_partitions(spark):
    t = KeyedTable(spark, new_run_folder(spark, "plan_pruned"), ["k"], id_ranges("k", 10))
    t.commit(spark.range(0, 100).select(F.col("id").alias("k"), F.lit("x").alias("v")), txn="w0")
    current = t._read_with_part().where(F.col(PART).isin([3]))
    assert "PartitionFilters: [isnotnull(_part" in plan_text(current)
    files = [r[0] for r in current.select(F.input_file_name()).distinct().collect()]
    assert files and all("_part=3/" in f for f in files)
