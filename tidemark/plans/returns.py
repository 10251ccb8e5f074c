"""Returns: bronze, silver and gold rules.

Silver first drops each line whose raw (order_id, order_dt, return_ts) text
arrived before, then parses dates and times and keeps, per (order_id, parsed
return_ts), the line that arrived last.  Gold adds the order date key, return
turnaround days and the 15-day policy flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import (
    date_id,
    normalize_label,
    parse_date,
    parse_timestamp,
    return_days,
    return_policy_flags,
)
from tidemark.operators.dedup import first_per_key, last_per_key
from tidemark.sources.feeds import BRONZE_ARRIVAL, RETURN_LINES, RETURNS, read_table
from tidemark.sources.landing import RESCUED, rescue_columns, with_lineage

RAW_KEYS = ("order_id", "order_dt", "return_ts")
KEYS = ("order_id", "return_ts")

BRONZE_COLUMNS = [
    "order_id", "order_dt", "return_ts", "reason", "return_id", "product_id",
    "refund_amount", RESCUED, "file_path", "line_no", "ingested_at",
]
SILVER_COLUMNS = [
    "order_id", "order_dt", "return_ts", "reason", "return_id", "product_id",
    "refund_amount", "file_path", "line_no", "processed_time",
]
GOLD_COLUMNS = [
    "order_id", "order_dt", "return_ts", "reason", "return_id", "product_id",
    "refund_amount", "date_id", "return_days", "is_within_policy", "is_late_return",
    "processed_time",
]


def to_bronze(landed: DataFrame, clock=None) -> DataFrame:
    typed = rescue_columns(landed, RETURN_LINES.typed, RETURN_LINES.extra)
    return with_lineage(typed, clock).select(*BRONZE_COLUMNS, "landed_at")


def first_raw_lines(bronze: DataFrame) -> DataFrame:
    """Per raw (order_id, order_dt, return_ts) text, the line that arrived first."""
    return first_per_key(bronze, RAW_KEYS, BRONZE_ARRIVAL)


def clean(bronze: DataFrame, clock=None) -> DataFrame:
    """Parse dates and times and normalise the reason; ``landed_at`` is kept."""
    clock = F.current_timestamp() if clock is None else clock
    return bronze.select(
        "order_id",
        parse_date("order_dt").alias("order_dt"),
        parse_timestamp("return_ts").alias("return_ts"),
        normalize_label("reason").alias("reason"),
        "return_id", "product_id", "refund_amount", "file_path", "line_no",
        clock.alias("processed_time"),
        "landed_at",
    )


def latest_per_key(cleaned: DataFrame) -> DataFrame:
    """Per (order_id, parsed return_ts), the line that arrived last."""
    return last_per_key(cleaned, KEYS, BRONZE_ARRIVAL).select(*SILVER_COLUMNS)


def enrich(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    days = return_days("return_ts", "order_dt")
    within, late = return_policy_flags(days)
    return silver.select(
        "order_id", "order_dt", "return_ts", "reason", "return_id", "product_id",
        "refund_amount",
        date_id("order_dt").alias("date_id"),
        days.alias("return_days"),
        within.alias("is_within_policy"),
        late.alias("is_late_return"),
        "processed_time",
        *keep,
    )


def silver_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch view of silver returns over every landed line."""
    landed = read_table(spark, source_dir, RETURNS)
    return latest_per_key(clean(first_raw_lines(to_bronze(landed))))


def gold_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch view of gold returns over every landed line."""
    return enrich(silver_returns(spark, source_dir))


# DuckDB statement of the batch views: raw-triple first arrival, parsing,
# last arrival per parsed key, policy measures.  Ends with ``gold_returns``.
GOLD_RETURNS_SQL_CTE = r"""
WITH first_raw AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, order_dt, return_ts ORDER BY landed_at, source_file, line_no) AS rn
        FROM return_feed) WHERE rn = 1
), parsed AS (
    SELECT order_id,
        CASE WHEN regexp_matches(regexp_replace(order_dt, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN TRY_CAST(regexp_replace(order_dt, '^\s+|\s+$', '', 'g') AS DATE) END AS order_dt,
        CASE WHEN regexp_matches(regexp_replace(return_ts, '^\s+|\s+$', '', 'g'),
                                 '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$')
             THEN TRY_CAST(replace(regexp_replace(return_ts, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS return_ts,
        upper(trim(reason)) AS reason, return_id, product_id, refund_amount,
        source_file, line_no, landed_at
    FROM first_raw
), silver_returns AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, return_ts ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
        FROM parsed) WHERE rn = 1
), gold_returns AS (
    SELECT *, strftime(order_dt, '%Y%m%d') AS date_id,
        CAST(date_diff('day', order_dt, CAST(return_ts AS DATE)) AS INTEGER) AS return_days
    FROM silver_returns
), gold_returns_flagged AS (
    SELECT *, CASE WHEN return_days <= 15 THEN 1 ELSE 0 END AS is_within_policy,
        CASE WHEN return_days > 15 THEN 1 ELSE 0 END AS is_late_return
    FROM gold_returns
)
"""
