"""The three landed feeds and the four master files.

A landed feed holds one record per landed CSV line: the line's fields as text
(or as the types the landing declared), plus the landing lineage
``source_file`` (path of the landed file), ``line_no`` (line within that file,
the header being line 1) and ``landed_at`` (when the file landed).  Arrival
order is ``(landed_at, source_file, line_no)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.workspace import table_path

ITEMS = "order_item_feed"
RETURNS = "return_feed"
SHIPMENTS = "shipment_feed"
DELIVERIES = "delivery_feed"
LANDED_FILES = "landed_file"
CUSTOMERS = "customer_master"
PRODUCTS = "product_master"
BRANDS = "brand_master"
CATEGORIES = "category_master"

LINEAGE = ("source_file", "line_no", "landed_at")
# arrival order of landed lines, and of the same lines once in bronze
ARRIVAL = ("landed_at", "source_file", "line_no")
BRONZE_ARRIVAL = ("landed_at", "file_path", "line_no")

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("item_seq", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("unit_price_currency", T.StringType()),
        T.StructField("discount_pct", T.StringType()),
        T.StructField("tax_amount", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("coupon_code", T.StringType()),
        T.StructField("gift_wrap", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

RETURN_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_dt", T.StringType()),
        T.StructField("return_ts", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("return_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("refund_amount", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

SHIPMENT_SCHEMA = T.StructType(
    [
        T.StructField("shipment_id", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_dt", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Feed:
    """What every layer needs to know about one landed feed."""

    name: str
    table: str
    schema: T.StructType
    # declared bronze types: column -> Spark type the text must fit, else rescued
    typed: tuple[tuple[str, T.DataType], ...]
    # columns of the landed line outside the declared bronze schema
    extra: tuple[str, ...]
    # business key of the raw feed (used by audits)
    raw_key: tuple[str, ...]

    @property
    def landed_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in LINEAGE]


ORDER_ITEMS = Feed(
    name="order_items",
    table=ITEMS,
    schema=ITEM_SCHEMA,
    typed=(("tax_amount", T.DecimalType(18, 2)),),
    extra=("gift_wrap",),
    raw_key=("order_id", "item_seq"),
)
RETURN_LINES = Feed(
    name="returns",
    table=RETURNS,
    schema=RETURN_SCHEMA,
    typed=(),
    extra=(),
    raw_key=("order_id", "return_ts"),
)
SHIPMENT_LINES = Feed(
    name="shipments",
    table=SHIPMENTS,
    schema=SHIPMENT_SCHEMA,
    typed=(),
    extra=(),
    raw_key=("shipment_id", "order_id"),
)
FEEDS = (ORDER_ITEMS, RETURN_LINES, SHIPMENT_LINES)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch read of one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(source_dir, name))


def arrival_order() -> list[Column]:
    """Columns that, ascending, put landed lines in the order they arrived."""
    return [F.col(c) for c in ARRIVAL]


def arrival_struct() -> Column:
    """A comparable value giving a landed line's arrival position."""
    return F.struct(*[F.col(c) for c in ARRIVAL])
