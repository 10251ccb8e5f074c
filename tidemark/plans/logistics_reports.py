"""Shipment and return analytics over the gold views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import parse_refund
from tidemark.plans import returns, shipments
from tidemark.plans.returns import GOLD_RETURNS_SQL_CTE as _RET
from tidemark.plans.shipments import GOLD_SHIPMENTS_SQL_CTE as _SHP


def carrier_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments per carrier group and order month, with the group's share of the month."""
    gold = shipments.gold_shipments(spark, source_dir)
    per = gold.groupBy(F.date_format("order_dt", "yyyy-MM").alias("month"), "carrier_group").agg(
        F.count(F.lit(1)).alias("shipments")
    )
    w = Window.partitionBy("month")
    return per.withColumn("share", F.col("shipments") / F.sum("shipments").over(w))


CARRIER_MONTHLY_VOLUME_SQL = _SHP + """
, per AS (SELECT strftime(order_dt, '%Y-%m') AS month, carrier_group, CAST(count(*) AS BIGINT) AS shipments
          FROM gold_shipments GROUP BY 1, 2)
SELECT month, carrier_group, shipments, shipments / sum(shipments) OVER (PARTITION BY month) AS share
FROM per
"""


def carrier_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment counts and weekend-order share per carrier and carrier group."""
    gold = shipments.gold_shipments(spark, source_dir)
    out = gold.groupBy("carrier", "carrier_group").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("is_weekend").cast("bigint").alias("weekend_shipments")
    )
    return out.withColumn("weekend_share", F.col("weekend_shipments") / F.col("shipments"))


CARRIER_ANALYSIS_SQL = _SHP + """
SELECT carrier, carrier_group, CAST(count(*) AS BIGINT) AS shipments,
    CAST(sum(is_weekend) AS BIGINT) AS weekend_shipments, sum(is_weekend) / count(*) AS weekend_share
FROM gold_shipments GROUP BY 1, 2
"""


def shipment_split_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with two or more shipments, their distinct carriers and mixed groups."""
    gold = shipments.gold_shipments(spark, source_dir).where(F.col("order_id").isNotNull())
    out = gold.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_distinct("carrier").alias("carriers"),
        F.max((F.col("carrier_group") == "Domestic").cast("int")).alias("_d"),
        F.max((F.col("carrier_group") == "International").cast("int")).alias("_i"),
    )
    return out.where(F.col("shipments") >= 2).select(
        "order_id", "shipments", "carriers", (F.col("_d") * F.col("_i")).cast("int").alias("mixed_groups")
    )


SHIPMENT_SPLIT_ORDERS_SQL = _SHP + """
SELECT order_id, CAST(count(*) AS BIGINT) AS shipments, CAST(count(DISTINCT carrier) AS BIGINT) AS carriers,
    CAST(max(CASE WHEN carrier_group = 'Domestic' THEN 1 ELSE 0 END)
         * max(CASE WHEN carrier_group = 'International' THEN 1 ELSE 0 END) AS INTEGER) AS mixed_groups
FROM gold_shipments WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def return_turnaround_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of return days with policy outcome counts and the cumulative share."""
    gold = returns.gold_returns(spark, source_dir)
    per = gold.groupBy("return_days").agg(
        F.count(F.lit(1)).alias("returns"),
        F.sum("is_within_policy").cast("bigint").alias("within_policy"),
        F.sum("is_late_return").cast("bigint").alias("late"),
    )
    # one row per distinct day count: a small table, ordered in a single window
    known = F.when(F.col("return_days").isNotNull(), F.col("returns"))
    every = Window.partitionBy(F.lit(0))
    so_far = every.orderBy("return_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum(known).over(so_far) / F.sum(known).over(every)
    return per.withColumn("cumulative_share", F.when(F.col("return_days").isNotNull(), share))


RETURN_TURNAROUND_DISTRIBUTION_SQL = _RET + """
, per AS (SELECT return_days, CAST(count(*) AS BIGINT) AS returns,
                 CAST(sum(is_within_policy) AS BIGINT) AS within_policy, CAST(sum(is_late_return) AS BIGINT) AS late
          FROM gold_returns_flagged GROUP BY 1)
SELECT return_days, returns, within_policy, late,
    CASE WHEN return_days IS NULL THEN NULL ELSE
        (SELECT sum(p2.returns) FROM per p2 WHERE p2.return_days <= per.return_days)
        / (SELECT sum(p3.returns) FROM per p3 WHERE p3.return_days IS NOT NULL) END AS cumulative_share
FROM per
"""


def refund_amount_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund totals per cleaned reason, reading '$', '₹' and plain refund texts."""
    gold = returns.gold_returns(spark, source_dir).withColumn("_refund", parse_refund("refund_amount"))
    return gold.groupBy("reason").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count("_refund").alias("refunds_parsed"),
        F.sum("_refund").cast("double").alias("refund_total"),
    )


REFUND_AMOUNT_BY_REASON_SQL = _RET + r"""
, r AS (SELECT reason, CASE WHEN regexp_matches(regexp_replace(regexp_replace(refund_amount, '[,\s]', '', 'g'), '^[$₹]', ''),
                                                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                       THEN TRY_CAST(regexp_replace(regexp_replace(refund_amount, '[,\s]', '', 'g'), '^[$₹]', '') AS DECIMAL(18,2)) END AS refund
        FROM gold_returns_flagged)
SELECT reason, CAST(count(*) AS BIGINT) AS returns, CAST(count(refund) AS BIGINT) AS refunds_parsed,
    CAST(sum(refund) AS DOUBLE) AS refund_total
FROM r GROUP BY 1
"""


def return_reason_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return counts, mean turnaround and late share per reason and return month."""
    gold = returns.gold_returns(spark, source_dir)
    out = gold.groupBy("reason", F.date_format("return_ts", "yyyy-MM").alias("return_month")).agg(
        F.count(F.lit(1)).alias("returns"),
        F.avg("return_days").alias("avg_return_days"),
        F.sum("is_late_return").cast("bigint").alias("late_returns"),
    )
    return out.withColumn("late_share", F.col("late_returns") / F.col("returns"))


RETURN_REASON_ANALYSIS_SQL = _RET + """
SELECT reason, strftime(return_ts, '%Y-%m') AS return_month, CAST(count(*) AS BIGINT) AS returns,
    avg(return_days) AS avg_return_days, CAST(sum(is_late_return) AS BIGINT) AS late_returns,
    sum(is_late_return) / count(*) AS late_share
FROM gold_returns_flagged GROUP BY 1, 2
"""


def return_before_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns dated before their order date (the 15-day rule counts them within policy)."""
    gold = returns.gold_returns(spark, source_dir)
    return gold.where(F.col("return_days") < 0).select(
        "order_id", "return_ts", "order_dt", "return_days", "is_within_policy"
    )


RETURN_BEFORE_ORDER_SQL = _RET + """
SELECT order_id, return_ts, order_dt, return_days, is_within_policy
FROM gold_returns_flagged WHERE return_days < 0
"""


def daily_return_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per return date: returns, late returns, parsed refunds and their total."""
    gold = returns.gold_returns(spark, source_dir).withColumn("_refund", parse_refund("refund_amount"))
    return gold.groupBy(F.to_date("return_ts").alias("return_date")).agg(
        F.count(F.lit(1)).alias("returns"),
        F.sum("is_late_return").cast("bigint").alias("late_returns"),
        F.count("_refund").alias("refunds_parsed"),
        F.sum("_refund").cast("double").alias("refund_total"),
    )


DAILY_RETURN_SUMMARY_SQL = _RET + r"""
SELECT CAST(return_ts AS DATE) AS return_date, CAST(count(*) AS BIGINT) AS returns,
    CAST(sum(is_late_return) AS BIGINT) AS late_returns,
    CAST(count(r) AS BIGINT) AS refunds_parsed, CAST(sum(r) AS DOUBLE) AS refund_total
FROM (SELECT *, CASE WHEN regexp_matches(regexp_replace(regexp_replace(refund_amount, '[,\s]', '', 'g'), '^[$₹]', ''),
                                         '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                     THEN TRY_CAST(regexp_replace(regexp_replace(refund_amount, '[,\s]', '', 'g'), '^[$₹]', '') AS DECIMAL(18,2)) END AS r
      FROM gold_returns_flagged)
GROUP BY 1
"""
