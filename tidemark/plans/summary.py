"""Daily sales summary per date and currency, built once and refreshed incrementally.

The first build aggregates all of gold.  A refresh finds the newest
transaction date M and recomputes only groups dated M-30 .. M (31 dates),
upserting them by (date_id, currency) with NULL-equal keys, so a NULL currency
keeps a single row.  Older groups keep their totals even if late rows changed
them; that bounded recomputation is the point of the refresh.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keyed_table import KeyedTable

SUMMARY_KEYS = ("date_id", "currency")
SUMMARY_COLUMNS = [
    "date_id", "currency", "total_quantity", "total_gross_amount",
    "total_discount_amount", "total_tax_amount", "total_net_amount",
]
REFRESH_DAYS = 30


def daily_totals(gold: DataFrame) -> DataFrame:
    """Totals per (date_id, currency) over gold rows, exact decimals.

    Quantity, gross and tax are plain sums; discount and net sums are rounded
    half away from zero to 2 places.  Sums skip NULLs and are NULL when every
    input is NULL.  One partial aggregation per task, then one shuffle of the
    (small) group rows.
    """
    return gold.groupBy(F.col("date_id"), F.col("unit_price_currency").alias("currency")).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("gross_amount").alias("total_gross_amount"),
        F.round(F.sum("total_discount_amount"), 2).alias("total_discount_amount"),
        F.sum("tax_amount").alias("total_tax_amount"),
        F.round(F.sum("net_amount"), 2).alias("total_net_amount"),
    )


def sort_summary(df: DataFrame) -> DataFrame:
    """Ascending by date_id then currency, NULLs first."""
    return df.orderBy(F.col("date_id").asc_nulls_first(), F.col("currency").asc_nulls_first())


def as_report(df: DataFrame) -> DataFrame:
    """Summary rows with the money totals reported as double."""
    return df.select(
        "date_id", "currency", "total_quantity",
        *[F.col(c).cast("double").alias(c) for c in SUMMARY_COLUMNS[3:]],
    )


def max_transaction_date(gold: DataFrame) -> _dt.date | None:
    """Newest transaction date of gold (one scalar to the driver)."""
    return gold.agg(F.max("transaction_date")).first()[0]


def trailing_window(df: DataFrame, anchor: _dt.date, days: int = REFRESH_DAYS, column: str = "transaction_date") -> DataFrame:
    """Rows dated on or after ``anchor - days``: ``days + 1`` calendar dates.

    The anchor is a literal, so the filter reaches the Parquet scan.
    """
    return df.where(F.col(column) >= F.lit(anchor - _dt.timedelta(days=days)))


def summary_partition(df: DataFrame):
    """Summary rows live in one partition per month (yyyyMM of date_id)."""
    return F.substring(df["date_id"], 1, 6).cast("bigint")


def summary_table(spark, root: str) -> KeyedTable:
    return KeyedTable(spark, root, SUMMARY_KEYS, partition_by=summary_partition, null_safe=True)


def refresh_daily_summary(
    gold: DataFrame, table: KeyedTable, txn: str, days: int | None = REFRESH_DAYS,
    newest: Callable[[], _dt.date | None] | None = None,
) -> DataFrame:
    """Build the summary on first use, else recompute the trailing window and upsert.

    ``days=None`` recomputes every group.  An empty gold table is a no-op.
    ``newest`` gives gold's newest transaction date where that is known without a
    scan.  Returns the summary table's current rows.
    """
    if not table.exists() or days is None:
        totals = daily_totals(gold)
    else:
        anchor = max_transaction_date(gold) if newest is None else newest()
        if anchor is None:
            return table.read()
        totals = daily_totals(trailing_window(gold, anchor, days))
    table.commit(totals.select(*SUMMARY_COLUMNS), txn=txn, mode="upsert")
    return table.read()


def stale_groups(current: DataFrame, gold: DataFrame) -> DataFrame:
    """Summary groups whose stored totals differ from a full recomputation over gold.

    A bounded refresh leaves groups older than its window as they were; this
    lists them (and groups missing from the summary) with both sets of totals,
    so an operator can decide when a full rebuild is due.  One aggregation of
    gold and one NULL-safe full outer join of two small per-group tables.
    """
    truth = daily_totals(gold)
    a = current.select(*[F.col(c).alias(f"s_{c}") for c in SUMMARY_COLUMNS], F.lit(True).alias("stored"))
    b = truth.select(*[F.col(c).alias(f"t_{c}") for c in SUMMARY_COLUMNS], F.lit(True).alias("computed"))
    cond = a["s_date_id"].eqNullSafe(b["t_date_id"]) & a["s_currency"].eqNullSafe(b["t_currency"])
    j = a.join(b, cond, "full_outer")
    differs = F.col("stored").isNull() | F.col("computed").isNull()
    for c in SUMMARY_COLUMNS[2:]:
        differs = differs | ~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))
    status = (
        F.when(F.col("computed").isNull(), "not_in_gold").when(F.col("stored").isNull(), "missing").otherwise("stale")
    )
    out = j.where(differs).select(
        F.coalesce("s_date_id", "t_date_id").alias("date_id"),
        F.coalesce("s_currency", "t_currency").alias("currency"),
        status.alias("status"),
        F.col("s_total_net_amount").cast("double").alias("stored_net_amount"),
        F.col("t_total_net_amount").cast("double").alias("true_net_amount"),
        F.col("s_total_quantity").alias("stored_quantity"),
        F.col("t_total_quantity").alias("true_quantity"),
    )
    return out
