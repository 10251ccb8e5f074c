"""Publish the snowflake model: five dimensions, three facts, and a check of every reference.

All tables lie below one root.  Each publication writes only rows that are new or
have changed, so one over unchanged input leaves every table as it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.keyed_table import KeyedTable, hash_buckets
from tidemark.plans import dimensions, returns, shipments
from tidemark.plans.pipeline import Lakehouse
from tidemark.sources.feeds import ITEMS, ORDER_ITEMS, RETURN_LINES, RETURNS, SHIPMENT_LINES, SHIPMENTS
from tidemark.workspace import new_run_folder

# each dimension with its key and the job that builds it
DIMENSIONS = {
    "dim_categories": ("category_code", dimensions.dim_categories),
    "dim_brands": ("brand_code", dimensions.dim_brands),
    "dim_products": ("product_id", dimensions.dim_products),
    "dim_customers": ("customer_id", dimensions.dim_customers),
    "dim_date": ("date_key", dimensions.dim_date),
}
FACTS = {ORDER_ITEMS.name: "fact_order_items", RETURN_LINES.name: "fact_order_returns", SHIPMENT_LINES.name: "fact_order_shipments"}

# (child, column, parent, column): where a table refers to a dimension
REFERENCES = (
    ("dim_brands", "category_code", "dim_categories", "category_code"),
    ("dim_products", "category_code", "dim_categories", "category_code"),
    ("dim_products", "brand_code", "dim_brands", "brand_code"),
    ("fact_order_items", "product_id", "dim_products", "product_id"),
    ("fact_order_returns", "product_id", "dim_products", "product_id"),
    ("fact_order_items", "customer_id", "dim_customers", "customer_id"),
    ("fact_order_items", "date_id", "dim_date", "date_key"),
    ("fact_order_returns", "date_id", "dim_date", "date_key"),
    ("fact_order_shipments", "order_dt", "dim_date", "calendar_date"),
)


def changed_rows(current: DataFrame, table: KeyedTable) -> DataFrame:
    """Rows of ``current`` that the table doesn't hold with the same values."""
    if not table.exists():
        return current
    held = table.read()
    same = reduce(lambda a, b: a & b, [current[c].eqNullSafe(held[c]) for c in current.columns])
    return current.join(held, same, "left_anti")


def check_references(tables: dict[str, DataFrame], references: Sequence[tuple[str, str, str, str]] = REFERENCES) -> DataFrame:
    """Per reference: the child's rows, those without a value, and those whose value the parent lacks.

    Children are counted by value before they meet the parent, so a customer or
    product with very many rows is one row there.
    """
    reports = []
    for child, column, parent, key in references:
        values = tables[child].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
        known = tables[parent].select(F.col(key).alias("value"), F.lit(True).alias("known")).distinct()
        lacking = F.col("value").isNotNull() & F.col("known").isNull()
        count = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
        reports.append(values.join(known, "value", "left").agg(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
            count("rows").alias("child_rows"), count(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_refs"),
            count(F.when(lacking, F.col("rows"))).alias("unmatched_refs"), F.count_if(lacking).alias("unmatched_values"),
        ))
    return reduce(DataFrame.unionByName, reports)


@dataclass
class GoldModel:
    """The published tables below ``root``; ``buckets`` is the number of parts of the customer and product dimensions."""

    spark: SparkSession
    root: str
    buckets: int = 16
    lake: Lakehouse = field(init=False)

    def __post_init__(self) -> None:
        self.lake = Lakehouse(self.spark, self.root, gold_names=FACTS)

    def dimension(self, name: str) -> KeyedTable:
        key, _ = DIMENSIONS[name]
        parts = hash_buckets([key], self.buckets) if name in ("dim_products", "dim_customers") else None
        return KeyedTable(self.spark, f"{self.root}/gold/{name}", [key], parts)

    def publish(self, source_dir: str) -> None:
        """Bring every table up to date with the masters and landed feeds of ``source_dir``."""
        for name, (_, build) in DIMENSIONS.items():
            table = self.dimension(name)
            table.commit(changed_rows(build(self.spark, source_dir), table), txn=f"{name}:{len(table.committed_versions())}")
        self.lake.run_items(source_dir, f"{ITEMS}.parquet")
        self.lake.run_returns(source_dir, f"{RETURNS}.parquet")
        self.lake.run_shipments(source_dir, f"{SHIPMENTS}.parquet")

    def tables(self) -> dict[str, DataFrame]:
        """All eight tables as written."""
        facts = {FACTS[feed.name]: self.lake.gold(feed).read() for feed in (ORDER_ITEMS, RETURN_LINES, SHIPMENT_LINES)}
        return {name: self.dimension(name).read() for name in DIMENSIONS} | facts


def publish_gold_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the whole model and report on every reference between its tables."""
    model = GoldModel(spark, new_run_folder(spark, "gold_model"))
    model.publish(source_dir)
    return check_references(model.tables())


_MODEL_SQL = (
    dimensions.ENRICHED_ITEMS_SQL_CTE
    + ", " + returns.GOLD_RETURNS_SQL_CTE.strip()[len("WITH"):]
    + ", " + shipments.GOLD_SHIPMENTS_SQL_CTE.strip()[len("WITH"):]
    + """, fact_order_items AS (SELECT * FROM gold_items_net),
fact_order_returns AS (SELECT * FROM gold_returns_flagged), fact_order_shipments AS (SELECT * FROM gold_shipments)
"""
)

PUBLISH_GOLD_MODEL_SQL = _MODEL_SQL + " UNION ALL ".join(f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS child_rows,
    count(*) FILTER ({column} IS NULL) AS null_refs,
    count(*) FILTER ({column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS unmatched_refs,
    count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS unmatched_values
FROM {child}""" for child, column, parent, key in REFERENCES)
