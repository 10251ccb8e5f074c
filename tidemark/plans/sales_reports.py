"""Sales analytics over gold order items.

All reports read the batch gold view, so their work grows with the landed
feed.  Aggregations run map-side first (partial aggregation), which keeps a
hot customer or product from concentrating raw rows in one task; ranking
reports use a row-number limit that Spark applies before the shuffle as well
as after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import day_of_week
from tidemark.plans import items
from tidemark.plans.items import GOLD_ITEMS_SQL_CTE as _CTE


def _gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return items.gold_items(spark, source_dir)


def _dbl(c) -> F.Column:
    return c.cast("double")


def _month(c) -> F.Column:
    return F.date_format(c, "yyyy-MM")


# --------------------------------------------------------------- revenue
def daily_net_by_currency(gold: DataFrame) -> DataFrame:
    """Net revenue per (currency, transaction_date); 0 when every amount is NULL."""
    return (
        gold.where(F.col("transaction_date").isNotNull() & F.col("unit_price_currency").isNotNull())
        .groupBy(F.col("unit_price_currency").alias("currency"), "transaction_date")
        .agg(F.coalesce(F.sum("net_amount"), F.lit(0).cast("decimal(38,2)")).alias("net_amount"))
    )


def daily_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net revenue per currency with its running total since the first sales day."""
    daily = daily_net_by_currency(_gold(spark, source_dir))
    w = Window.partitionBy("currency").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "currency", "transaction_date", _dbl(F.col("net_amount")).alias("net_amount"),
        _dbl(F.sum("net_amount").over(w)).alias("running_net_amount"),
    )


DAILY_REVENUE_RUNNING_TOTAL_SQL = _CTE + """
, daily AS (
    SELECT unit_price_currency AS currency, transaction_date, coalesce(sum(net_amount), 0) AS net_amount
    FROM gold_items_net WHERE transaction_date IS NOT NULL AND unit_price_currency IS NOT NULL
    GROUP BY 1, 2)
SELECT currency, transaction_date, CAST(net_amount AS DOUBLE) AS net_amount,
    CAST(sum(net_amount) OVER (PARTITION BY currency ORDER BY transaction_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_net_amount
FROM daily
"""


def rolling_7day_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-calendar-day net revenue per currency for each sales day."""
    daily = daily_net_by_currency(_gold(spark, source_dir)).withColumn(
        "_day", F.unix_date("transaction_date")
    )
    w = Window.partitionBy("currency").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "currency", "transaction_date",
        _dbl(F.sum("net_amount").over(w)).alias("net_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_sales"),
    )


ROLLING_7DAY_NET_REVENUE_SQL = _CTE + """
, daily AS (
    SELECT unit_price_currency AS currency, transaction_date, coalesce(sum(net_amount), 0) AS net_amount
    FROM gold_items_net WHERE transaction_date IS NOT NULL AND unit_price_currency IS NOT NULL
    GROUP BY 1, 2)
SELECT a.currency, a.transaction_date, CAST(sum(b.net_amount) AS DOUBLE) AS net_7d,
    CAST(count(*) AS INTEGER) AS days_with_sales
FROM daily a JOIN daily b ON a.currency = b.currency
    AND b.transaction_date BETWEEN a.transaction_date - INTERVAL 6 DAY AND a.transaction_date
GROUP BY 1, 2
"""


def revenue_by_month_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross, discount and net sales with order and line counts per month, channel, currency."""
    gold = _gold(spark, source_dir)
    return gold.groupBy(
        _month("transaction_date").alias("month"), "channel",
        F.col("unit_price_currency").alias("currency"),
    ).agg(
        _dbl(F.sum("gross_amount")).alias("gross_amount"),
        _dbl(F.sum("total_discount_amount")).alias("discount_amount"),
        _dbl(F.sum("net_amount")).alias("net_amount"),
        F.count_distinct("transaction_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


REVENUE_BY_MONTH_CHANNEL_SQL = _CTE + """
SELECT strftime(transaction_date, '%Y-%m') AS month, channel, unit_price_currency AS currency,
    CAST(sum(gross_amount) AS DOUBLE) AS gross_amount,
    CAST(sum(total_discount_amount) AS DOUBLE) AS discount_amount,
    CAST(sum(net_amount) AS DOUBLE) AS net_amount,
    CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines
FROM gold_items_net GROUP BY 1, 2, 3
"""


def coupon_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders and amounts per cleaned coupon code (NULL = none) and currency."""
    gold = _gold(spark, source_dir)
    return gold.groupBy("coupon_code", F.col("unit_price_currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_id").alias("orders"),
        _dbl(F.sum("gross_amount")).alias("gross_amount"),
        _dbl(F.sum("total_discount_amount")).alias("discount_amount"),
        _dbl(F.sum("net_amount")).alias("net_amount"),
    )


COUPON_USAGE_SUMMARY_SQL = _CTE + """
SELECT coupon_code, unit_price_currency AS currency, CAST(count(*) AS BIGINT) AS lines,
    CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders,
    CAST(sum(gross_amount) AS DOUBLE) AS gross_amount,
    CAST(sum(total_discount_amount) AS DOUBLE) AS discount_amount,
    CAST(sum(net_amount) AS DOUBLE) AS net_amount
FROM gold_items_net GROUP BY 1, 2
"""


def weekday_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and net revenue by weekday (1 = Monday) and hour of order time, per currency."""
    gold = _gold(spark, source_dir)
    return (
        gold.where(F.col("transaction_ts").isNotNull() & F.col("unit_price_currency").isNotNull())
        .groupBy(
            F.col("unit_price_currency").alias("currency"),
            day_of_week("transaction_ts").cast("int").alias("day_of_week"),
            F.hour("transaction_ts").cast("int").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _dbl(F.coalesce(F.sum("net_amount"), F.lit(0))).alias("net_amount"),
        )
    )


WEEKDAY_SALES_PROFILE_SQL = _CTE + """
SELECT unit_price_currency AS currency, CAST(isodow(transaction_ts) AS INTEGER) AS day_of_week,
    CAST(hour(transaction_ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS lines,
    CAST(coalesce(sum(net_amount), 0) AS DOUBLE) AS net_amount
FROM gold_items_net WHERE transaction_ts IS NOT NULL AND unit_price_currency IS NOT NULL
GROUP BY 1, 2, 3
"""


# -------------------------------------------------------------- customers
def customer_revenue_frame(gold: DataFrame) -> DataFrame:
    return gold.groupBy("customer_id", F.col("unit_price_currency").alias("currency")).agg(
        F.count_distinct("transaction_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_amount").alias("net_revenue"),
        F.min("transaction_date").alias("first_order_date"),
        F.max("transaction_date").alias("last_order_date"),
    )


def customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, net revenue and first / last order date per customer and currency."""
    df = customer_revenue_frame(_gold(spark, source_dir))
    return df.withColumn("net_revenue", _dbl(F.col("net_revenue")))


CUSTOMER_REVENUE_SQL = _CTE + """
SELECT customer_id, unit_price_currency AS currency,
    CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
    CAST(sum(net_amount) AS DOUBLE) AS net_revenue,
    min(transaction_date) AS first_order_date, max(transaction_date) AS last_order_date
FROM gold_items_net GROUP BY 1, 2
"""


def top_customers_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest net revenue in each currency (a top-k report)."""
    df = customer_revenue_frame(_gold(spark, source_dir)).where(
        F.col("currency").isNotNull() & F.col("net_revenue").isNotNull()
    )
    w = Window.partitionBy("currency").orderBy(F.col("net_revenue").desc(), F.col("customer_id").asc())
    ranked = df.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)
    return ranked.select(
        "currency", F.col("rank_no").cast("int"), "customer_id", _dbl(F.col("net_revenue")).alias("net_revenue")
    )


TOP_CUSTOMERS_BY_REVENUE_SQL = _CTE + """
, cr AS (
    SELECT customer_id, unit_price_currency AS currency, sum(net_amount) AS net_revenue
    FROM gold_items_net GROUP BY 1, 2)
SELECT currency, CAST(rank_no AS INTEGER) AS rank_no, customer_id, CAST(net_revenue AS DOUBLE) AS net_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY net_revenue DESC, customer_id) AS rank_no
      FROM cr WHERE currency IS NOT NULL AND net_revenue IS NOT NULL)
WHERE rank_no <= 10
"""


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per first-purchase month and months since, with retention."""
    gold = _gold(spark, source_dir).where(F.col("transaction_date").isNotNull())
    active = gold.select(
        "customer_id", F.trunc("transaction_date", "month").alias("m")
    ).distinct()
    first = active.groupBy(F.col("customer_id").alias("cid")).agg(F.min("m").alias("cohort"))
    joined = active.join(first, active["customer_id"].eqNullSafe(first["cid"])).select(
        "customer_id", "m", "cohort"
    )
    since = F.months_between("m", "cohort").cast("int")
    counts = joined.groupBy(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), since.alias("months_since")).agg(
        F.count("customer_id").alias("active_customers")
    )
    sizes = first.groupBy(F.date_format("cohort", "yyyy-MM").alias("cohort_month")).agg(
        F.count("cid").alias("cohort_size")
    )
    out = counts.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


MONTHLY_COHORT_RETENTION_SQL = _CTE + """
, active AS (SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS m
             FROM gold_items_net WHERE transaction_date IS NOT NULL),
first AS (SELECT customer_id, min(m) AS cohort FROM active GROUP BY 1),
counts AS (SELECT strftime(f.cohort, '%Y-%m') AS cohort_month,
                  CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS months_since,
                  CAST(count(a.customer_id) AS BIGINT) AS active_customers
           FROM active a JOIN first f ON a.customer_id IS NOT DISTINCT FROM f.customer_id GROUP BY 1, 2),
sizes AS (SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(count(customer_id) AS BIGINT) AS cohort_size
          FROM first GROUP BY 1)
SELECT c.cohort_month, months_since, active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM counts c JOIN sizes s ON c.cohort_month = s.cohort_month
"""


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: customers, those with two or more orders, and their share."""
    gold = _gold(spark, source_dir).where(
        F.col("transaction_date").isNotNull() & F.col("transaction_id").isNotNull()
    )
    per = gold.groupBy(_month("transaction_date").alias("month"), "customer_id").agg(
        F.count_distinct("transaction_id").alias("n")
    )
    out = per.groupBy("month").agg(
        F.count("customer_id").alias("customers"),
        F.count(F.when((F.col("n") >= 2) & F.col("customer_id").isNotNull(), 1)).alias("repeat_customers"),
    )
    return out.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


REPEAT_PURCHASE_RATE_SQL = _CTE + """
, per AS (SELECT strftime(transaction_date, '%Y-%m') AS month, customer_id,
                 count(DISTINCT transaction_id) AS n
          FROM gold_items_net WHERE transaction_date IS NOT NULL AND transaction_id IS NOT NULL
          GROUP BY 1, 2)
SELECT month, CAST(count(customer_id) AS BIGINT) AS customers,
    CAST(count(CASE WHEN n >= 2 AND customer_id IS NOT NULL THEN 1 END) AS BIGINT) AS repeat_customers,
    count(CASE WHEN n >= 2 AND customer_id IS NOT NULL THEN 1 END) / count(customer_id) AS repeat_rate
FROM per GROUP BY 1
"""


# ----------------------------------------------------------------- orders
def _orders(gold: DataFrame) -> DataFrame:
    """One row per non-NULL transaction_id with its lines, units, channel, currency, value."""
    return gold.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.min("channel").alias("channel"),
        F.min("unit_price_currency").alias("currency"),
        F.sum("net_amount").alias("value"),
    )


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have each number of lines, per channel, with their units."""
    orders = _orders(_gold(spark, source_dir))
    return orders.groupBy("channel", "lines").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units")
    )


BASKET_SIZE_DISTRIBUTION_SQL = _CTE + """
, o AS (SELECT transaction_id, count(*) AS lines, sum(quantity) AS units, min(channel) AS channel
        FROM gold_items_net WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT channel, CAST(lines AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS orders,
    CAST(sum(units) AS BIGINT) AS units
FROM o GROUP BY 1, 2
"""


def approx_order_value_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile order value per currency (rank error 1/accuracy).

    ``percentile_approx`` keeps a mergeable quantile sketch per currency, so
    the orders are summarised map-side and every returned value is an actual
    order value.
    """
    orders = _orders(_gold(spark, source_dir)).where(F.col("value").isNotNull())
    q = F.percentile_approx(_dbl(F.col("value")), [0.5, 0.9, 0.99], accuracy)
    out = orders.groupBy("currency").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select(
        "currency", "orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def daily_customer_sketches(gold: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog sketch of buying customers per (date_id, currency).

    Sketches are built map-side and merged, so no group's customer set is
    gathered in one place; stored, they roll up to weeks or months with
    ``hll_union_agg`` without rereading the facts.  Small groups are counted
    exactly (the sketch keeps individual hashes until it fills).
    """
    return gold.where(F.col("transaction_date").isNotNull()).groupBy(
        "date_id", F.col("unit_price_currency").alias("currency")
    ).agg(F.hll_sketch_agg("customer_id", lg_k).alias("customers_sketch"))


def approx_distinct_customers_daily(spark: SparkSession, source_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buying customers per (date_id, currency), about 1% error at lg_k 14."""
    sketches = daily_customer_sketches(_gold(spark, source_dir), lg_k)
    return sketches.select(
        "date_id", "currency", _dbl(F.hll_sketch_estimate("customers_sketch")).alias("approx_customers")
    )


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all units sold.

    Units per product are summed map-side, so a hot product costs one partial
    row per task; the per-product totals are exact, well inside the allowed
    error.
    """
    gold = _gold(spark, source_dir).where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    per = gold.groupBy("product_id").agg(F.sum("quantity").alias("units")).checkpoint()  # one row per product
    total = per.agg(F.sum("units")).first()[0] or 0
    out = per.where(F.col("units") >= F.lit(total) * share)
    return out.select(
        "product_id", F.col("units").cast("bigint").alias("approx_units"),
        F.try_divide("units", F.lit(total)).cast("double").alias("share"),
    )
