"""Sales by the region in which each customer lived when ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import strip_ws
from tidemark.operators.dedup import tasks_for
from tidemark.plans import items
from tidemark.plans.dimensions import join_spreading, most_frequent
from tidemark.sources.feeds import CUSTOMERS, ITEMS, read_table


def version_at(lines: DataFrame, masters: DataFrame, frequent: DataFrame) -> DataFrame:
    """``lines`` with ``version``: their customer's fields as of ``transaction_ts``.

    That is the version with the latest ``updated_at`` up to then, or else the
    earliest one; NULL for unknown customers.  A customer's few versions are one
    row of the join, so no line is repeated.
    """
    fields = [c for c in masters.columns if c not in ("customer_id", "updated_at")]
    versions = masters.groupBy("customer_id").agg(
        F.array_sort(F.collect_set(F.struct("updated_at", *fields))).alias("versions")
    )
    joined = join_spreading(lines, versions, "customer_id", frequent, ["transaction_id", "seq_no"], tasks_for(lines))
    so_far = F.filter("versions", lambda v: v["updated_at"] <= F.col("transaction_ts"))
    version = F.coalesce(F.try_element_at(so_far, F.lit(-1)), F.try_element_at("versions", F.lit(1)))
    return joined.withColumn("version", version).drop("versions")


def regional_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers, lines and net revenue per country, state and currency, by the address at the time of order."""
    masters = read_table(spark, source_dir, CUSTOMERS).select("customer_id", "updated_at", "country_code", "shipping_state")
    lines = items.gold_items(spark, source_dir).select(
        "transaction_id", "seq_no", "customer_id", "transaction_ts", F.col("unit_price_currency").alias("currency"), "net_amount"
    )
    region = lambda name: F.upper(strip_ws(F.col(f"version.{name}")))
    placed = version_at(lines, masters, most_frequent(read_table(spark, source_dir, ITEMS), "customer_id")).select(
        region("country_code").alias("country"), region("shipping_state").alias("state"), "currency", "transaction_id", "customer_id", "net_amount"
    )
    group = ["country", "state", "currency"]
    orders = placed.groupBy(*group, "transaction_id", "customer_id").agg(F.count("*").alias("lines"), F.sum("net_amount").alias("net"))
    return orders.groupBy(*group).agg(
        F.count_distinct("transaction_id").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("lines").alias("lines"), F.sum("net").cast("double").alias("net_revenue"),
    )


REGIONAL_SALES_SQL = items.GOLD_ITEMS_SQL_CTE + r"""
, numbered AS (SELECT row_number() OVER () AS n, * FROM gold_items_net),
placed AS (
    SELECT l.*, upper(regexp_replace(v.country_code, '^\s+|\s+$', '', 'g')) AS country,
        upper(regexp_replace(v.shipping_state, '^\s+|\s+$', '', 'g')) AS state
    FROM numbered l LEFT JOIN customer_master v ON l.customer_id = v.customer_id
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY
        CASE WHEN v.updated_at <= transaction_ts THEN v.updated_at END DESC NULLS LAST, v.updated_at) = 1
)
SELECT country, state, unit_price_currency AS currency, count(DISTINCT transaction_id) AS orders,
    count(DISTINCT customer_id) AS customers, count(*) AS lines, CAST(sum(net_amount) AS DOUBLE) AS net_revenue
FROM placed GROUP BY 1, 2, 3
"""
