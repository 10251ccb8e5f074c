"""Streaming aggregates of the order-item stream.

``daily_sales_totals`` keeps running totals per (date_id, currency) in
Structured Streaming state.  It reads the silver order-item change rows, so
deduplication (first arrival wins) has already happened, and it folds each
change row in with a sign: +1 for inserts and post-images, -1 for
pre-images.  Each total is kept as a signed exact sum plus a signed count of
non-NULL inputs, so a total whose inputs are all NULL reads as NULL, as a
batch SUM would.  Updated groups are upserted into a keyed table after every
micro-batch; the state and the table's transaction ids make a restart lose
nothing and count nothing twice.

``hourly_orders`` counts distinct orders per hour of order time with a
two-day event-time watermark: hours close once the watermark passes them,
and rows older than the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keyed_table import CHANGE_TYPE, DELETE, PRE, KeyedTable
from tidemark.plans import items, summary
from tidemark.streaming.runner import run_available

_MEASURES = ("quantity", "gross_amount", "total_discount_amount", "tax_amount", "net_amount")


def signed_gold(changes: DataFrame) -> DataFrame:
    """Gold measures of silver change rows with their sign (+1 / -1)."""
    sign = F.when(F.col(CHANGE_TYPE).isin(PRE, DELETE), F.lit(-1)).otherwise(F.lit(1))
    gold = items.enrich(changes.withColumn("__sign", sign), keep=("__sign",))
    return gold.select("date_id", "unit_price_currency", "__sign", *_MEASURES)


def signed_sums(gold: DataFrame) -> DataFrame:
    """Per (date_id, currency): signed sums and signed non-NULL counts of each measure."""
    aggs = []
    for m in _MEASURES:
        aggs.append(F.sum(F.col("__sign") * F.col(m)).alias(f"s_{m}"))
        aggs.append(F.sum(F.col("__sign") * F.col(m).isNotNull().cast("int")).alias(f"n_{m}"))
    return gold.groupBy("date_id", F.col("unit_price_currency").alias("currency")).agg(*aggs)


def totals_from_sums(sums: DataFrame) -> DataFrame:
    """Summary rows (exact decimals) from signed sums and counts."""

    def total(m):
        return F.when(F.col(f"n_{m}") > 0, F.col(f"s_{m}"))

    return sums.select(
        "date_id", "currency",
        total("quantity").cast("bigint").alias("total_quantity"),
        total("gross_amount").alias("total_gross_amount"),
        F.round(total("total_discount_amount"), 2).alias("total_discount_amount"),
        total("tax_amount").alias("total_tax_amount"),
        F.round(total("net_amount"), 2).alias("total_net_amount"),
    )


def daily_sales_totals(changes_stream: DataFrame, table: KeyedTable, checkpoint: str, name: str) -> None:
    """Run the streaming totals over all available change rows, upserting updated groups."""
    sums = signed_sums(signed_gold(changes_stream))

    def each(batch: DataFrame, batch_id: int) -> None:
        table.commit(totals_from_sums(batch).select(*summary.SUMMARY_COLUMNS), txn=f"{name}:{batch_id}")

    run_available(sums.writeStream.outputMode("update").foreachBatch(each), checkpoint)


def hourly_orders(bronze_stream: DataFrame, watermark: str = "2 days") -> DataFrame:
    """Distinct orders per hour of order time, closed by an event-time watermark."""
    # watermarks need a TIMESTAMP column: shop-local order times are read in the session zone
    rows = bronze_stream.where(F.col("order_id").isNotNull() & F.col("order_ts").isNotNull()).select(
        "order_id", F.col("order_ts").cast("timestamp").alias("event_time")
    )
    deduped = rows.withWatermark("event_time", watermark).dropDuplicates(["order_id", "event_time"])
    per = deduped.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("orders"))
    return per.select(
        F.col("w.start").cast("timestamp_ntz").alias("hour_start"),
        F.col("w.end").cast("timestamp_ntz").alias("hour_end"),
        "orders",
    )
