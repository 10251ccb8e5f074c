"""Reports that combine facts with each other or with the product dimension.

Each fact is first aggregated to the grain of the join (order or product),
so the joins move one row per order or product instead of raw lines, and a
hot key cannot pile its raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import parse_refund
from tidemark.plans import items, returns, shipments
from tidemark.plans.dimensions import DIM_PRODUCTS_SQL_CTE, dim_products


def order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: item lines, shipments and returns, with unshipped and orphan flags."""
    it = items.gold_items(spark, source_dir).where(F.col("transaction_id").isNotNull()).groupBy(
        F.col("transaction_id").alias("order_id")
    ).agg(F.count(F.lit(1)).alias("item_lines"))
    sh = shipments.gold_shipments(spark, source_dir).where(F.col("order_id").isNotNull()).groupBy(
        "order_id"
    ).agg(F.count(F.lit(1)).alias("shipments"))
    rt = returns.gold_returns(spark, source_dir).where(F.col("order_id").isNotNull()).groupBy(
        "order_id"
    ).agg(F.count(F.lit(1)).alias("returns"))
    j = it.join(sh, "order_id", "full_outer").join(rt, "order_id", "full_outer")
    il, s, r = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("item_lines", "shipments", "returns"))
    return j.select(
        "order_id", il.alias("item_lines"), s.alias("shipments"), r.alias("returns"),
        ((il > 0) & (s == 0)).cast("int").alias("unshipped"),
        ((s > 0) & (il == 0)).cast("int").alias("orphan_shipment"),
        ((r > 0) & (il == 0)).cast("int").alias("orphan_return"),
    )


def _category_of(df: DataFrame, products: DataFrame) -> DataFrame:
    """Attach each row's current product category (NULL when unknown)."""
    p = products.select(F.col("product_id").alias("_pid"), "category_code")
    return df.join(p, df["product_id"] == p["_pid"], "left").drop("_pid")


def return_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned lines over sold lines per current product category."""
    products = dim_products(spark, source_dir)
    sold = items.gold_items(spark, source_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    ret = returns.gold_returns(spark, source_dir).where(F.col("product_id").isNotNull()).groupBy(
        "product_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    s = _category_of(sold, products).groupBy(F.col("category_code").alias("s_cat")).agg(
        F.sum("n").alias("sold_lines")
    )
    r = _category_of(ret, products).groupBy(F.col("category_code").alias("r_cat")).agg(
        F.sum("n").alias("returned_lines")
    )
    j = s.join(r, F.col("s_cat").eqNullSafe(F.col("r_cat")), "full_outer").select(
        F.coalesce("s_cat", "r_cat").alias("category_code"),
        F.coalesce("sold_lines", F.lit(0)).cast("bigint").alias("sold_lines"),
        F.coalesce("returned_lines", F.lit(0)).cast("bigint").alias("returned_lines"),
    )
    rate = F.when(F.col("sold_lines") > 0, F.col("returned_lines") / F.col("sold_lines"))
    return j.withColumn("return_rate", rate)


def top_products_per_category_month(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units in each category and month (a top-k report)."""
    gold = items.gold_items(spark, source_dir).where(
        F.col("transaction_date").isNotNull() & F.col("quantity").isNotNull()
    )
    per = gold.groupBy("product_id", F.date_format("transaction_date", "yyyy-MM").alias("month")).agg(
        F.sum("quantity").alias("units")
    )
    per = _category_of(per, dim_products(spark, source_dir))
    w = Window.partitionBy("category_code", "month").orderBy(F.col("units").desc(), F.col("product_id").asc_nulls_first())
    ranked = per.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)
    return ranked.select(
        "category_code", "month", F.col("rank_no").cast("int"), "product_id", F.col("units").cast("bigint")
    )


_ALL = (
    items.GOLD_ITEMS_SQL_CTE
    + ", " + returns.GOLD_RETURNS_SQL_CTE.strip()[len("WITH"):]
    + ", " + shipments.GOLD_SHIPMENTS_SQL_CTE.strip()[len("WITH"):]
)

# DuckDB statement of ``order_reconciliation``.
ORDER_RECONCILIATION_SQL = _ALL + """
, it AS (SELECT transaction_id AS order_id, count(*) AS n FROM gold_items_net WHERE transaction_id IS NOT NULL GROUP BY 1),
sh AS (SELECT order_id, count(*) AS n FROM gold_shipments WHERE order_id IS NOT NULL GROUP BY 1),
rt AS (SELECT order_id, count(*) AS n FROM gold_returns_flagged WHERE order_id IS NOT NULL GROUP BY 1),
ids AS (SELECT order_id FROM it UNION SELECT order_id FROM sh UNION SELECT order_id FROM rt),
j AS (SELECT ids.order_id, CAST(coalesce(it.n, 0) AS BIGINT) AS item_lines,
             CAST(coalesce(sh.n, 0) AS BIGINT) AS shipments, CAST(coalesce(rt.n, 0) AS BIGINT) AS returns
      FROM ids LEFT JOIN it USING (order_id) LEFT JOIN sh USING (order_id) LEFT JOIN rt USING (order_id))
SELECT order_id, item_lines, shipments, returns,
    CASE WHEN item_lines > 0 AND shipments = 0 THEN 1 ELSE 0 END AS unshipped,
    CASE WHEN shipments > 0 AND item_lines = 0 THEN 1 ELSE 0 END AS orphan_shipment,
    CASE WHEN returns > 0 AND item_lines = 0 THEN 1 ELSE 0 END AS orphan_return
FROM j
"""

_WITH_PRODUCTS = ", " + DIM_PRODUCTS_SQL_CTE

# DuckDB statement of ``return_rate_by_category``.
RETURN_RATE_BY_CATEGORY_SQL = _ALL + _WITH_PRODUCTS + """
, s AS (SELECT p.category_code, count(*) AS n FROM gold_items_net g
        LEFT JOIN dim_products p ON g.product_id = p.product_id GROUP BY 1),
r AS (SELECT p.category_code, count(*) AS n FROM gold_returns_flagged g
      LEFT JOIN dim_products p ON g.product_id = p.product_id WHERE g.product_id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.category_code, r.category_code) AS category_code,
    CAST(coalesce(s.n, 0) AS BIGINT) AS sold_lines, CAST(coalesce(r.n, 0) AS BIGINT) AS returned_lines,
    CASE WHEN coalesce(s.n, 0) > 0 THEN coalesce(r.n, 0) / s.n END AS return_rate
FROM s FULL OUTER JOIN r ON s.category_code IS NOT DISTINCT FROM r.category_code
"""

# DuckDB statement of ``top_products_per_category_month``.
TOP_PRODUCTS_PER_CATEGORY_MONTH_SQL = items.GOLD_ITEMS_SQL_CTE + _WITH_PRODUCTS + """
, per AS (SELECT product_id, strftime(transaction_date, '%Y-%m') AS month, sum(quantity) AS units
          FROM gold_items_net WHERE transaction_date IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2),
cat AS (SELECT per.*, p.category_code FROM per LEFT JOIN dim_products p ON per.product_id = p.product_id)
SELECT category_code, month, CAST(rank_no AS INTEGER) AS rank_no, product_id, CAST(units AS BIGINT) AS units
FROM (SELECT *, row_number() OVER (PARTITION BY category_code, month ORDER BY units DESC, product_id) AS rank_no
      FROM cat) WHERE rank_no <= 5
"""


# currencies whose amounts are written with a dollar sign
DOLLAR_CURRENCIES = ("USD", "AUD", "SGD")


def net_sales_after_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales, refunded lines and refunds per sales month and currency.

    Returns are matched to the sold lines of the same order and product; both
    sides are first aggregated to that grain, so the join moves one row per
    (order, product).  Returns that match no sold line carry no currency and
    are left out.  ``net_after_refunds`` is net sales minus the parsed refunds in
    the order's currency: those marked with its sign, and those without one.
    Refunds with another currency's sign are summed apart, in ``other_currency_refunds``.
    """
    sold = items.gold_items(spark, source_dir).where(
        F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull()
    ).groupBy(F.col("transaction_id").alias("order_id"), "product_id").agg(
        F.min(F.date_format("transaction_date", "yyyy-MM")).alias("month"),
        F.min("unit_price_currency").alias("currency"),
        F.sum("net_amount").alias("net"),
    )
    refund, text = parse_refund("refund_amount"), F.ltrim("refund_amount")
    by_mark = {"dollar": text.startswith("$"), "rupee": text.startswith("₹")}
    by_mark["plain"] = ~(by_mark["dollar"] | by_mark["rupee"])
    refunded = returns.gold_returns(spark, source_dir).where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    ).groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("returned"), *[F.sum(F.when(marked, refund)).alias(mark) for mark, marked in by_mark.items()]
    )
    sums = sold.join(refunded, ["order_id", "product_id"], "left").groupBy("month", "currency").agg(
        F.sum("net").alias("net_sales"), F.coalesce(F.sum("returned"), F.lit(0)).cast("bigint").alias("returned_lines"),
        *[F.sum(mark).alias(mark) for mark in by_mark],
    )
    currency, none = F.upper(F.trim(F.coalesce("currency", F.lit("")))), F.lit(0)
    own = {"plain": F.lit(True), "dollar": currency.isin(*DOLLAR_CURRENCIES), "rupee": currency == "INR"}
    total = sum((F.coalesce(F.when(fits, F.col(mark)), none) for mark, fits in own.items()), none)
    other = sum((F.coalesce(F.when(~fits, F.col(mark)), none) for mark, fits in own.items()), none)
    return sums.select(
        "month", "currency", F.col("net_sales").cast("double").alias("net_sales"), "returned_lines",
        total.cast("double").alias("refund_total"), (F.col("net_sales") - total).cast("double").alias("net_after_refunds"),
        other.cast("double").alias("other_currency_refunds"),
    )


_REFUND_SQL = r"""CASE WHEN regexp_matches(regexp_replace(regexp_replace(refund_amount, '[,\s]', '', 'g'), '^[$₹]', ''),
                                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
       THEN TRY_CAST(regexp_replace(regexp_replace(refund_amount, '[,\s]', '', 'g'), '^[$₹]', '') AS DECIMAL(18,2)) END"""

# DuckDB statement of ``net_sales_after_refunds``.
NET_SALES_AFTER_REFUNDS_SQL = _ALL + f"""
, sold AS (SELECT transaction_id AS order_id, product_id, min(strftime(transaction_date, '%Y-%m')) AS month,
                  min(unit_price_currency) AS currency, sum(net_amount) AS net
           FROM gold_items_net WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
refunds AS (SELECT order_id, product_id, {_REFUND_SQL} AS refund,
            CASE WHEN ltrim(refund_amount) LIKE '$%' THEN '$' WHEN ltrim(refund_amount) LIKE '₹%' THEN '₹' ELSE '' END AS mark
            FROM gold_returns_flagged WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
matched AS (SELECT s.*, r.refund, r.product_id IS NOT NULL AS returned, r.mark = ''
                OR r.mark = '$' AND upper(trim(coalesce(currency, ''))) IN ('USD', 'AUD', 'SGD')
                OR r.mark = '₹' AND upper(trim(coalesce(currency, ''))) = 'INR' AS own
            FROM sold s LEFT JOIN refunds r USING (order_id, product_id)),
sales AS (SELECT month, currency, sum(net) AS net FROM sold GROUP BY 1, 2),
back AS (SELECT month, currency, count(*) FILTER (returned) AS returned, coalesce(sum(refund) FILTER (own), 0) AS refund,
                coalesce(sum(refund) FILTER (NOT own), 0) AS other FROM matched GROUP BY 1, 2)
SELECT s.month, s.currency, CAST(net AS DOUBLE) AS net_sales, CAST(returned AS BIGINT) AS returned_lines,
    CAST(refund AS DOUBLE) AS refund_total, CAST(net - refund AS DOUBLE) AS net_after_refunds,
    CAST(other AS DOUBLE) AS other_currency_refunds
FROM sales s JOIN back b ON s.month IS NOT DISTINCT FROM b.month AND s.currency IS NOT DISTINCT FROM b.currency
"""
