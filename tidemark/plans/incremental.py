"""Incremental jobs over a folder of landed feeds.

Each job builds a fresh lakehouse below the session's checkpoint folder, lands
the feed(s) of ``source_dir`` through the streaming stages it needs and
returns the resulting table.  Returned money columns are doubles; the tables
keep exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import items, returns, shipments, summary
from tidemark.plans.pipeline import Lakehouse
from tidemark.sources.feeds import ITEMS, ORDER_ITEMS, RETURN_LINES, RETURNS, SHIPMENT_LINES, SHIPMENTS
from tidemark.streaming.runner import append_sink, stream_table
from tidemark.streaming.totals import daily_sales_totals, hourly_orders
from tidemark.workspace import new_run_folder


def _lakehouse(spark: SparkSession, name: str) -> Lakehouse:
    return Lakehouse(spark, new_run_folder(spark, name))


def _glob(table: str) -> str:
    return f"{table}.parquet"


def bronze_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed order-item lines appended to bronze with typed tax and rescued values."""
    lh = _lakehouse(spark, "bronze_order_items")
    lh.ingest(ORDER_ITEMS, source_dir, _glob(ITEMS))
    return lh.bronze(ORDER_ITEMS).select(*items.BRONZE_COLUMNS)


def bronze_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed return lines appended to bronze as text, with lineage."""
    lh = _lakehouse(spark, "bronze_returns")
    lh.ingest(RETURN_LINES, source_dir, _glob(RETURNS))
    return lh.bronze(RETURN_LINES).select(*returns.BRONZE_COLUMNS)


def bronze_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed shipment lines from CSV files appended to bronze, with lineage."""
    lh = _lakehouse(spark, "bronze_shipments")
    lh.ingest(SHIPMENT_LINES, source_dir, _glob(SHIPMENTS), source_glob="*.csv")
    return lh.bronze(SHIPMENT_LINES).select(*shipments.BRONZE_COLUMNS)


def processed_file_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and rows taken into each bronze table, from the bronze lineage."""
    lh = _lakehouse(spark, "processed_file_count")
    lh.ingest(ORDER_ITEMS, source_dir, _glob(ITEMS))
    lh.ingest(RETURN_LINES, source_dir, _glob(RETURNS))
    lh.ingest(SHIPMENT_LINES, source_dir, _glob(SHIPMENTS), source_glob="*.csv")
    return bronze_file_counts(lh)


def bronze_file_counts(lh: Lakehouse) -> DataFrame:
    """One row per feed: distinct landed files and rows in its bronze table."""
    parts = [
        lh.bronze(feed).agg(
            F.lit(feed.name).alias("feed"),
            F.count_distinct("file_path").alias("files"),
            F.count(F.lit(1)).alias("rows"),
        )
        for feed in (ORDER_ITEMS, RETURN_LINES, SHIPMENT_LINES)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver order items (first arrival per key wins) built by the streaming stages."""
    lh = _lakehouse(spark, "silver_order_items")
    lh.ingest(ORDER_ITEMS, source_dir, _glob(ITEMS))
    lh.refine_items()
    return lh.silver(ORDER_ITEMS).read().select(*items.SILVER_COLUMNS)


def silver_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver returns keyed by order and parsed return time."""
    lh = _lakehouse(spark, "silver_returns")
    lh.ingest(RETURN_LINES, source_dir, _glob(RETURNS))
    lh.refine_returns()
    return lh.silver(RETURN_LINES).read().select(*returns.SILVER_COLUMNS)


def silver_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver shipments keyed by shipment and order, the last arrival winning."""
    lh = _lakehouse(spark, "silver_shipments")
    lh.ingest(SHIPMENT_LINES, source_dir, _glob(SHIPMENTS), source_glob="*.csv")
    lh.refine_shipments()
    return lh.silver(SHIPMENT_LINES).read().select(*shipments.SILVER_COLUMNS)


def gold_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold sales lines built from silver change rows by the streaming stages."""
    lh = _lakehouse(spark, "gold_order_items")
    lh.run_items(source_dir, _glob(ITEMS))
    return items.report_doubles(lh.gold(ORDER_ITEMS).read())


def gold_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold returns with turnaround days and policy flags."""
    lh = _lakehouse(spark, "gold_returns")
    lh.run_returns(source_dir, _glob(RETURNS))
    return lh.gold(RETURN_LINES).read().select(*returns.GOLD_COLUMNS)


def gold_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold shipments with carrier group and weekend-order flag."""
    lh = _lakehouse(spark, "gold_shipments")
    lh.run_shipments(source_dir, _glob(SHIPMENTS))
    return lh.gold(SHIPMENT_LINES).read().select(*shipments.GOLD_COLUMNS)


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stage for all three feeds, then the summary; returns the summary."""
    lh = _lakehouse(spark, "nightly_refresh")
    lh.nightly(source_dir, source_dir, source_dir, _glob(ITEMS), _glob(RETURNS), _glob(SHIPMENTS))
    return summary.sort_summary(summary.as_report(lh.summary_table().read()))


def stream_daily_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales totals kept in streaming state over the deduplicated item stream."""
    lh = _lakehouse(spark, "stream_daily_sales_totals")
    lh.ingest(ORDER_ITEMS, source_dir, _glob(ITEMS))
    lh.refine_items()
    table = summary.summary_table(spark, f"{lh.root}/gold/stream_daily_totals")
    daily_sales_totals(
        lh.silver(ORDER_ITEMS).change_stream(), table, lh.checkpoint("stream_daily_totals"),
        name="stream_daily_totals",
    )
    return summary.sort_summary(summary.as_report(table.read()))


def stream_hourly_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per closed hour of order time, from the bronze item stream (two-day watermark)."""
    lh = _lakehouse(spark, "stream_hourly_orders")
    lh.ingest(ORDER_ITEMS, source_dir, _glob(ITEMS))
    out = f"{lh.root}/gold/hourly_orders"
    append_sink(
        hourly_orders(stream_table(spark, lh.bronze_path(ORDER_ITEMS))), out, lh.checkpoint("hourly_orders")
    )
    return spark.read.parquet(out)
