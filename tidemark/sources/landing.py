"""Landing streams, declared schemas, rescued values and lineage.

Landed lines arrive as files in a landing folder.  Two layouts are read:

* landed-line records (Parquet): each record already carries the line's
  fields and its landing lineage ``source_file``, ``line_no``, ``landed_at``;
* plain CSV files with a header (``sources.headered``), whose lineage comes from
  the file itself.

Both are Structured Streaming file sources, so each landed file is taken once
per checkpoint and a rerun over the same folder adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cleaning import parse_decimal_text, parse_int_text, strip_ws

RESCUED = "_rescued_data"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names an existing folder, in any store that Spark reads."""
    if "*" in path:
        return False
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def landed_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of landed-line records from Parquet files in ``folder``.

    A table that is itself a folder of part files may be named like a file.
    """
    if is_folder(spark, table := f"{folder.rstrip('/')}/{file_glob}"):
        folder, file_glob = table, "*.parquet"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def fits(text: Column, dtype: T.DataType) -> Column:
    """The value of ``text`` in ``dtype`` when it fits exactly, else NULL."""
    if isinstance(dtype, T.DecimalType):
        return parse_decimal_text(text, dtype.precision, dtype.scale)
    if isinstance(dtype, T.IntegerType):
        return parse_int_text(text)
    if isinstance(dtype, T.LongType):
        t = strip_ws(text)
        return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
    return text.try_cast(dtype)


def rescue_columns(
    df: DataFrame, typed: Sequence[tuple[str, T.DataType]], extra: Sequence[str]
) -> DataFrame:
    """Cast declared columns; keep misfits and unknown columns in ``_rescued_data``.

    The row is always kept.  ``_rescued_data`` is NULL when nothing was
    rescued, else a JSON object from column name to the original text.  What an
    earlier step has rescued stays in it.
    """
    fields = []
    flags = []
    typed_cols = {}
    for name, dtype in typed:
        raw = F.col(name)
        value = fits(raw, dtype)
        typed_cols[name] = value
        bad = raw.isNotNull() & value.isNull()
        fields.append(F.when(bad, raw).alias(name))
        flags.append(bad)
    for name in extra:
        fields.append(F.col(name).cast("string").alias(name))
        flags.append(F.col(name).isNotNull())
    if fields:
        # to_json leaves out NULL fields, so only rescued columns appear
        any_rescued = flags[0]
        for f in flags[1:]:
            any_rescued = any_rescued | f
        rescued = F.when(any_rescued, F.to_json(F.struct(*fields)))
    else:
        rescued = F.lit(None).cast("string")
    if RESCUED in df.columns:
        both = [F.from_json(c, "map<string,string>") for c in (F.col(RESCUED), rescued)]
        rescued = F.coalesce(F.to_json(F.map_concat(*both)), RESCUED, rescued)
    out = df.withColumn(RESCUED, rescued)
    for name, value in typed_cols.items():
        out = out.withColumn(name, value)
    return out.drop(*extra)


def with_lineage(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``file_path`` (the landed file) and ``ingested_at`` (processing time)."""
    clock = F.current_timestamp() if clock is None else clock
    return df.withColumn("file_path", F.col("source_file")).withColumn("ingested_at", clock)
