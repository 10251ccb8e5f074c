"""Even shards of documents by jump consistent hashing.

A document's shard follows from its id and the number of shards alone, so no
table of placements is kept, and a shard that is added takes documents only into
itself.  Within a shard, documents have gapless slots, for offsets into its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.workspace import new_run_folder, table_path

SHARDS = 24
JUMPS = 200  # a key jumps about ln(shards) times; after this many it stays, with any number of shards


def jump(key: Column, shards: int) -> Column:
    """(shard, next): the shard of ``key``, and the number of the next added shard that will take it.

    From shard b a key jumps to the shard floor((b + 1) / u), with u even in
    (0, 1] and drawn from the key and b.  It stays at the last one below ``shards``.
    """
    def leap(at: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1
        further = F.floor((at["next"] + 1) * F.lit(float(1 << 31)) / draw)
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), further.alias("next"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, JUMPS))), start, leap)


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, ``grown_shard`` (with one more shard) and ``slot``, from 0 in each shard.

    Equal keys share a shard, NULL ones too.  Every row has its own slot,
    repeated rows as well; slots follow the order in which rows are stored.
    Columns of ``docs`` with these three names are replaced.  Texts, empty or
    NULL, play no part.

    Slots are counted for each part of the input and added up, so no task
    holds more of a shard than one part of the input does.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "shards")
    placed = docs.select(
        F.struct(*docs.drop("shard", "grown_shard", "slot").columns).alias("doc"), jump(F.col(key), shards).alias("jump"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"),
    )
    # stored, as a part that is read again after a loss may hold other rows
    placed.withColumn("shard", F.col("jump.shard").cast("int")).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")

    sizes = placed.groupBy("part", "shard").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part", "shard").orderBy("row")) - 1
    return placed.withColumn("place", place).join(starts, ["part", "shard"]).select(
        "doc.*", "shard", (F.col("start") + F.col("place")).alias("slot"),
        F.when(F.col("jump.next") == shards, F.lit(shards)).otherwise(F.col("shard")).alias("grown_shard"),
    )


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, key: str = "doc_id") -> None:
    """Write ``docs`` to one new folder for each shard, with their slots."""
    placed = assign_shards(docs, shards, key).drop("grown_shard")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard among 24, with its size as stored: the text's bytes and an 8-byte id."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(table_path(source_dir, "documents")).select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs)
