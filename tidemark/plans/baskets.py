"""Products that are bought together.

The work of an order grows with the square of its products.  Orders are
therefore cut into blocks of products, and each pair of blocks is a row of its
own, so that the largest orders are shared by many tasks as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import items
from tidemark.workspace import new_run_folder

BLOCK_PRODUCTS = 64


def product_pairs(contents: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """(order_id, product_a, product_b) for all pairs of products in an order, product_a < product_b.

    ``contents`` has each product of an order once.  ``block`` changes how the
    work is dealt out, never the result.
    """
    large = contents.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = contents.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    blocks = dealt.groupBy("order_id", "blocks", "block").agg(F.collect_list("product_id").alias("products"))

    within = blocks.select("order_id", F.explode("products").alias("one"), F.col("products").alias("others"))
    facing = blocks.where("block < blocks - 1").select(
        "order_id", "products", F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1)).alias("block")
    )
    others = blocks.where("blocks > 1").select("order_id", "block", F.col("products").alias("others"))
    across = facing.join(others, ["order_id", "block"]).select("order_id", F.explode("products").alias("one"), "others")

    met = within.select("order_id", "one", F.filter("others", lambda p: p > F.col("one")).alias("others")).unionByName(across)
    pairs = met.select("order_id", "one", F.explode("others").alias("other"))
    return pairs.select("order_id", F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b"))


def bought_together(lines: DataFrame, folder: str) -> DataFrame:
    """Confidence and lift of all product pairs in the orders of ``lines`` (order_id, product_id).

    Lines without an order or product count for nothing.  ``folder`` takes the
    orders' contents, which are read several times.
    """
    spark = lines.sparkSession
    lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct().write.parquet(folder)
    contents = spark.read.parquet(folder)
    together = product_pairs(contents).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = contents.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = contents.agg(F.count_distinct("order_id")).first()[0]
    for side in "ab":
        together = together.join(orders.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    both, a, b = (F.col(c) for c in ("orders_together", "orders_a", "orders_b"))
    return together.select(
        "product_a", "product_b", both, a, b, (both / a).alias("confidence_a_to_b"), (both / b).alias("confidence_b_to_a"),
        (both * F.lit(float(total)) / (a.cast("double") * b)).alias("lift"),
    )


def frequently_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pairs of products that share an order, with how much more often than chance."""
    return bought_together(items.silver_items(spark, source_dir), new_run_folder(spark, "baskets"))


FREQUENTLY_BOUGHT_TOGETHER_SQL = items.GOLD_ITEMS_SQL_CTE + """
, contents AS (SELECT DISTINCT order_id, product_id FROM silver_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
orders AS (SELECT product_id, count(*) AS n FROM contents GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
          FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, CAST(pairs.n AS BIGINT) AS orders_together, CAST(a.n AS BIGINT) AS orders_a,
    CAST(b.n AS BIGINT) AS orders_b, pairs.n / a.n AS confidence_a_to_b, pairs.n / b.n AS confidence_b_to_a,
    pairs.n * (SELECT count(DISTINCT order_id) FROM contents) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN orders a ON product_a = a.product_id JOIN orders b ON product_b = b.product_id
"""
