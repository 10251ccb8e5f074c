"""Infer column types of a landed feed from its CSV text, as a first ingest pins them.

Every landed column is rendered as CSV text (integers as digits, dates as
yyyy-MM-dd, timestamps as yyyy-MM-dd HH:mm:ss, NULL as an empty field) and
typed as the first of int, bigint, double, date, timestamp, string that every
non-empty value fits.  One aggregation pass per feed computes, per column and
candidate type, whether all values fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cleaning import DECIMAL_PATTERN, parse_decimal_text

# the types tried in this order, as Spark names them in a schema
TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "date": T.DateType(),
    "timestamp": T.TimestampNTZType(), "string": T.StringType(),
}
CANDIDATES = ("int", "bigint", "double", "date", "timestamp")


def csv_text(df: DataFrame, name: str) -> Column:
    """The column as it would be written in a CSV field (NULL for an empty field)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _fits(text: Column, kind: str) -> Column:
    digits = text.rlike(r"^[+-]?[0-9]+$")
    if kind == "int":
        return digits & text.try_cast("int").isNotNull()
    if kind == "bigint":
        return digits & text.try_cast("bigint").isNotNull()
    if kind == "double":
        return text.rlike(DECIMAL_PATTERN)
    if kind == "date":
        return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & text.try_cast("date").isNotNull()
    if kind == "timestamp":
        return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & text.try_cast(
            "timestamp_ntz"
        ).isNotNull()
    raise ValueError(kind)


def value_as(text: Column, data_type: T.DataType) -> Column:
    """The value that ``text`` is written for, by the same rules as inference; NULL if it doesn't fit."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.DecimalType):
        return parse_decimal_text(text, data_type.precision, data_type.scale)
    kind = next(kind for kind, known in TYPES.items() if known == data_type)
    return F.when(_fits(text, kind), text.try_cast(data_type))


def infer_value_types(values: DataFrame) -> DataFrame:
    """(column_name, inferred_type) from rows (column_name, text), with NULL text where a column has no value."""
    text = F.col("text")
    fits = [F.min(F.when(text.isNotNull(), _fits(text, kind).cast("int"))).alias(kind) for kind in CANDIDATES]
    inferred = F.lit("string")
    for kind in reversed(CANDIDATES):
        inferred = F.when(F.col(kind) == 1, F.lit(kind)).otherwise(inferred)
    return values.groupBy("column_name").agg(*fits).select("column_name", inferred.alias("inferred_type"))


def infer_column_types(df: DataFrame, columns: list[str], feed: str) -> DataFrame:
    """Rows (feed, column_name, inferred_type), one per column."""
    aggs = []
    for name in columns:
        t = csv_text(df, name)
        present = t.isNotNull() & (t != "")
        for kind in CANDIDATES:
            # min over present values: 1 when all fit, 0 when one does not, NULL when none present
            aggs.append(F.min(F.when(present, _fits(t, kind).cast("int"))).alias(f"{name}__{kind}"))
    flags = df.agg(*aggs)
    rows = []
    for name in columns:
        inferred = F.lit("string")
        for kind in reversed(CANDIDATES):
            inferred = F.when(F.col(f"{name}__{kind}") == 1, F.lit(kind)).otherwise(inferred)
        rows.append(F.struct(F.lit(feed).alias("feed"), F.lit(name).alias("column_name"), inferred.alias("inferred_type")))
    return flags.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def infer_landing_schema(
    spark, folder: str, hints: dict[str, T.DataType] | None = None, file_glob: str = "*.csv"
) -> T.StructType:
    """Infer a CSV landing folder's schema once, with hinted columns pinned.

    Spark samples the files with ``inferSchema``; columns named in ``hints``
    keep the hinted type (pin known-dirty columns as strings, so a later
    'Two' is cleaned instead of rescued).  Keep the result beside the
    checkpoint (``pin_schema``) so later runs reuse it instead of re-inferring.
    """
    inferred = (
        spark.read.option("header", True).option("inferSchema", True)
        .option("pathGlobFilter", file_glob).csv(folder).schema
    )
    hints = hints or {}
    return T.StructType([
        T.StructField(f.name, hints.get(f.name, f.dataType), True) for f in inferred.fields
    ])
