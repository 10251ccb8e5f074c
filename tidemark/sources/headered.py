"""Read CSV lines by the header of their own file, and lose no value.

A landing holds CSV files whose columns come in any order, some missing and some
unknown.  Each line is split into fields and these are named by its file's
header.  Values go to the declared column of that name if they fit its type;
all others are kept in ``_rescued_data``, a JSON object from name to text.

Fields are separated by commas.  A field in double quotes may hold commas, and a
doubled quote in it stands for one.  Fields don't hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.inference import value_as
from tidemark.sources.landing import RESCUED

FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'  # after a comma: quoted as a whole, or up to the next comma
QUOTED = r'^"(?:[^"]++|"")*+"\z'
PLACE_NAME = r"^_c[0-9]+$"


def split_fields(line: Column) -> Column:
    """The texts of a CSV line's fields; one with unpaired quotes stays as it is."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(f.rlike(QUOTED), inner(f)).otherwise(f))


def header_names(fields: Column) -> Column:
    """Names from a header's fields: empty and repeated ones become their place, such as ``_c2``."""
    unusable = lambda name, i: (name == "") | name.rlike(PLACE_NAME) | (F.array_position(fields, name) != i + 1)
    return F.transform(fields, lambda name, i: F.when(unusable(name, i), _place(i)).otherwise(name))


def _place(i: Column) -> Column:
    return F.concat(F.lit("_c"), i.cast("string"))


def named_values(names: Column, line: Column) -> Column:
    """A map from column name to text with the line's fields that aren't empty.

    Fields beyond the header's names, and all fields if there is no header, are
    named by their place.
    """
    entry = lambda text, i: F.struct(F.coalesce(F.get(names, i), _place(i)).alias("key"), text.alias("value"))
    entries = F.filter(F.transform(split_fields(line), entry), lambda e: e["value"] != "")
    return F.coalesce(F.map_from_entries(entries), F.create_map().cast("map<string,string>"))


def header_of(field: T.StructField) -> str:
    """The name that headers give to a declared column."""
    return (field.metadata or {}).get("header", field.name)


def typed_columns(values: Column, schema: T.StructType) -> list[Column]:
    """The declared columns of a map of named values, then ``_rescued_data`` with all that they don't hold."""
    columns = [value_as(values[header_of(f)], f.dataType).alias(f.name) for f in schema.fields]

    def misfit(name: Column, text: Column) -> Column:
        found = F.lit(True)
        for field in schema.fields:
            found = F.when(name == header_of(field), value_as(text, field.dataType).isNull()).otherwise(found)
        return found

    rescued = F.map_filter(values, misfit)
    return [*columns, F.when(F.size(rescued) > 0, F.to_json(rescued)).alias(RESCUED)]


def csv_line_stream(spark: SparkSession, folder: str, file_glob: str = "*.csv", root: str | None = None) -> DataFrame:
    """Stream of the lines of landed CSV files, each file once: (source_file, block, line, landed_at).

    ``source_file`` is relative to ``root`` where that is given; ``landed_at`` is
    the file's modification time.  ``number_lines`` gives the lines their numbers.
    """
    path = F.col("_metadata.file_path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        path = F.when(F.instr(path, prefix) > 0, F.substring_index(path, prefix, -1)).otherwise(path)
    lines = spark.readStream.option("pathGlobFilter", file_glob).text(folder)
    return lines.select(
        path.alias("source_file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Lines of whole files with ``line_no`` from 1, without blank ones.

    Lines are numbered within each block of a file, and blocks are added up, so
    a file of any size is shared by many tasks.
    """
    rows = lines.withColumn("row", F.monotonically_increasing_id())
    sizes = rows.groupBy("source_file", "block").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("source_file", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("source_file", "block").orderBy("row"))
    numbered = rows.withColumn("within", within).join(starts, ["source_file", "block"])
    return numbered.where(F.col("line") != "").select(
        "source_file", (F.col("start") + F.col("within")).cast("int").alias("line_no"), "line", "landed_at"
    )
