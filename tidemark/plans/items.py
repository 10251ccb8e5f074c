"""Order items: bronze, silver and gold rules.

Silver keeps the first arrival of each (order_id, item_seq) for good; gold
adds gross, discount and net amounts.  The same transforms run inside the
streaming pipeline and in the batch view ``gold_items``, which analytics use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import (
    coupon_flag,
    date_id,
    discount_amount,
    gross_amount,
    net_amount,
    normalize_channel,
    normalize_coupon,
    parse_percent,
    parse_price,
    parse_quantity,
)
from tidemark.functions.measures import MONEY
from tidemark.operators.dedup import first_per_key, last_per_key
from tidemark.sources.feeds import ITEMS, ORDER_ITEMS, arrival_order, read_table
from tidemark.sources.landing import RESCUED, rescue_columns, with_lineage

KEYS = ("order_id", "item_seq")
GOLD_KEYS = ("transaction_id", "seq_no")

BRONZE_COLUMNS = [
    "dt", "order_ts", "order_id", "item_seq", "customer_id", "product_id", "quantity",
    "unit_price", "unit_price_currency", "discount_pct", "tax_amount", "channel",
    "coupon_code", RESCUED, "file_path", "line_no", "ingested_at",
]
SILVER_COLUMNS = BRONZE_COLUMNS
GOLD_COLUMNS = [
    "date_id", "transaction_date", "transaction_ts", "transaction_id", "customer_id",
    "seq_no", "product_id", "channel", "coupon_code", "coupon_flag", "unit_price_currency",
    "quantity", "unit_price", "gross_amount", "discount_percent", "total_discount_amount",
    "tax_amount", "net_amount",
]
GOLD_MONEY = ("gross_amount", "total_discount_amount", "tax_amount", "net_amount")


def to_bronze(landed: DataFrame, clock=None) -> DataFrame:
    """Landed lines to bronze rows: declared types, rescued values, lineage.

    ``landed_at`` is kept after the documented columns so later layers can
    order rows by arrival.
    """
    typed = rescue_columns(landed, ORDER_ITEMS.typed, ORDER_ITEMS.extra)
    return with_lineage(typed, clock).select(*BRONZE_COLUMNS, "landed_at")


def clean(bronze: DataFrame, clock=None, price_mode: str = "digits") -> DataFrame:
    """Silver cleaning of bronze item rows (the key and lineage pass through)."""
    clock = F.current_timestamp() if clock is None else clock
    return bronze.select(
        "dt", "order_ts", "order_id", "item_seq", "customer_id", "product_id",
        parse_quantity("quantity").alias("quantity"),
        parse_price("unit_price", price_mode).alias("unit_price"),
        "unit_price_currency",
        parse_percent("discount_pct", price_mode).alias("discount_pct"),
        "tax_amount",
        normalize_channel("channel").alias("channel"),
        normalize_coupon("coupon_code").alias("coupon_code"),
        RESCUED, "file_path", "line_no",
        clock.alias("ingested_at"),
    )


def enrich(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Gold sales lines from silver rows; money stays exact decimal.

    Columns named in ``keep`` are passed through after the gold columns.
    """
    gross = gross_amount("quantity", "unit_price")
    disc = discount_amount(gross, "discount_pct")
    tax = F.col("tax_amount").cast(MONEY)
    return silver.select(
        date_id("dt").alias("date_id"),
        F.col("dt").alias("transaction_date"),
        F.col("order_ts").alias("transaction_ts"),
        F.col("order_id").alias("transaction_id"),
        "customer_id",
        F.col("item_seq").alias("seq_no"),
        "product_id", "channel", "coupon_code",
        coupon_flag("coupon_code").alias("coupon_flag"),
        "unit_price_currency", "quantity", "unit_price",
        gross.alias("gross_amount"),
        F.col("discount_pct").alias("discount_percent"),
        disc.alias("total_discount_amount"),
        tax.alias("tax_amount"),
        net_amount(gross, disc, tax).alias("net_amount"),
        *keep,
    )


def report_doubles(gold: DataFrame) -> DataFrame:
    """Gold rows with money reported as double, in the documented column order."""
    return gold.select(
        *[F.col(c).cast("double").alias(c) if c in GOLD_MONEY else F.col(c) for c in GOLD_COLUMNS]
    )


def first_arrivals(landed: DataFrame) -> DataFrame:
    """One landed line per key: the first to arrive (NULL keys equal)."""
    return first_per_key(landed, KEYS, arrival_order())


def last_arrivals(landed: DataFrame) -> DataFrame:
    """One landed line per key: the last to arrive, so corrections win."""
    return last_per_key(landed, KEYS, arrival_order())


def silver_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch view of silver order items over every landed line."""
    landed = read_table(spark, source_dir, ITEMS)
    return clean(to_bronze(first_arrivals(landed)))


def gold_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch view of gold order items (exact decimal money) over every landed line."""
    return enrich(silver_items(spark, source_dir))


# DuckDB statement of the batch views above, used to check them: first
# arrival per key, silver cleaning, gold measures in exact decimals.  Other
# statements start with this WITH clause and read ``gold_items_net``.
GOLD_ITEMS_SQL_CTE = r"""
WITH first_lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, item_seq ORDER BY landed_at, source_file, line_no) AS rn
        FROM order_item_feed) WHERE rn = 1
), silver_items AS (
    SELECT dt, order_ts, order_id, item_seq, customer_id, product_id,
        CASE WHEN lower(quantity) = 'two' THEN 2
             WHEN regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS INTEGER) END AS quantity,
        TRY_CAST(NULLIF(regexp_replace(unit_price, '[^0-9]', '', 'g'), '') AS DOUBLE) AS unit_price,
        unit_price_currency,
        TRY_CAST(NULLIF(regexp_replace(discount_pct, '[^0-9]', '', 'g'), '') AS DOUBLE) AS discount_pct,
        CASE WHEN regexp_matches(regexp_replace(tax_amount, '^\s+|\s+$', '', 'g'),
                                 '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_replace(tax_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS tax_amount,
        lower(CASE WHEN channel = 'web' THEN 'website' WHEN channel = 'app' THEN 'mobile'
                   ELSE channel END) AS channel,
        lower(coupon_code) AS coupon_code
    FROM first_lines
), priced AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(20,2)) AS DECIMAL(28,2)) AS gross
    FROM silver_items
), gold_items AS (
    SELECT strftime(dt, '%Y%m%d') AS date_id, dt AS transaction_date, order_ts AS transaction_ts,
        order_id AS transaction_id, customer_id, item_seq AS seq_no, product_id, channel,
        coupon_code, CASE WHEN coupon_code IS NOT NULL THEN 1 ELSE 0 END AS coupon_flag,
        unit_price_currency, quantity, unit_price, gross AS gross_amount,
        discount_pct AS discount_percent,
        CAST(round(CAST(gross AS DECIMAL(22,2)) * CAST(discount_pct AS DECIMAL(12,4)) * 0.01, 2) AS DECIMAL(28,2)) AS total_discount_amount,
        CAST(tax_amount AS DECIMAL(28,2)) AS tax_amount
    FROM priced
), gold_items_net AS (
    SELECT *, CAST(gross_amount - total_discount_amount + tax_amount AS DECIMAL(28,2)) AS net_amount
    FROM gold_items
)
"""

GOLD_ORDER_ITEMS_SQL = GOLD_ITEMS_SQL_CTE + """
SELECT date_id, transaction_date, transaction_ts, transaction_id, customer_id, seq_no, product_id,
    channel, coupon_code, coupon_flag, unit_price_currency, quantity, unit_price,
    CAST(gross_amount AS DOUBLE) AS gross_amount, discount_percent,
    CAST(total_discount_amount AS DOUBLE) AS total_discount_amount,
    CAST(tax_amount AS DOUBLE) AS tax_amount, CAST(net_amount AS DOUBLE) AS net_amount
FROM gold_items_net
"""
