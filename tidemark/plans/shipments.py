"""Shipments: bronze, silver and gold rules.

Silver parses the order date and normalises the carrier, keeping the last
arrival per (shipment_id, order_id), so a re-sent shipment replaces the
earlier carrier.  Gold adds the domestic / international carrier group and a
weekend-order flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import carrier_group, is_weekend, normalize_label, parse_date
from tidemark.operators.dedup import last_per_key
from tidemark.sources.feeds import BRONZE_ARRIVAL, SHIPMENT_LINES, SHIPMENTS, read_table
from tidemark.sources.landing import RESCUED, rescue_columns, with_lineage

KEYS = ("shipment_id", "order_id")
GOLD_KEYS = ("order_id", "shipment_id")

BRONZE_COLUMNS = [
    "shipment_id", "order_id", "order_dt", "carrier", RESCUED, "file_path", "line_no",
    "ingested_at",
]
SILVER_COLUMNS = [
    "shipment_id", "order_id", "order_dt", "carrier", "file_path", "line_no",
    "silver_processed_at",
]
GOLD_COLUMNS = [
    "shipment_id", "order_id", "order_dt", "carrier", "carrier_group", "is_weekend",
    "silver_processed_at",
]


def to_bronze(landed: DataFrame, clock=None) -> DataFrame:
    typed = rescue_columns(landed, SHIPMENT_LINES.typed, SHIPMENT_LINES.extra)
    return with_lineage(typed, clock).select(*BRONZE_COLUMNS, "landed_at")


def clean(bronze: DataFrame, clock=None) -> DataFrame:
    clock = F.current_timestamp() if clock is None else clock
    return bronze.select(
        "shipment_id", "order_id",
        parse_date("order_dt").alias("order_dt"),
        normalize_label("carrier").alias("carrier"),
        "file_path", "line_no",
        clock.alias("silver_processed_at"),
        "landed_at",
    )


def latest_per_key(cleaned: DataFrame) -> DataFrame:
    return last_per_key(cleaned, KEYS, BRONZE_ARRIVAL).select(*SILVER_COLUMNS)


def enrich(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return silver.select(
        "shipment_id", "order_id", "order_dt", "carrier",
        carrier_group("carrier").alias("carrier_group"),
        is_weekend("order_dt").alias("is_weekend"),
        "silver_processed_at",
        *keep,
    )


def silver_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = read_table(spark, source_dir, SHIPMENTS)
    return latest_per_key(clean(to_bronze(landed)))


def gold_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich(silver_shipments(spark, source_dir))


# DuckDB statement of the batch views; ends with ``gold_shipments``.
GOLD_SHIPMENTS_SQL_CTE = r"""
WITH silver_shipments AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT shipment_id, order_id,
            CASE WHEN regexp_matches(regexp_replace(order_dt, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN TRY_CAST(regexp_replace(order_dt, '^\s+|\s+$', '', 'g') AS DATE) END AS order_dt,
            upper(trim(carrier)) AS carrier, source_file, line_no,
            row_number() OVER (PARTITION BY shipment_id, order_id
                               ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
        FROM shipment_feed) WHERE rn = 1
), gold_shipments AS (
    SELECT *, CASE WHEN carrier IN ('ECOMEXPRESS', 'DELHIVERY', 'XPRESSBEES', 'BLUEDART')
                   THEN 'Domestic' ELSE 'International' END AS carrier_group,
        CASE WHEN isodow(order_dt) >= 6 THEN 1 ELSE 0 END AS is_weekend
    FROM silver_shipments
)
"""
