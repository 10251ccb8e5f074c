"""Near-duplicate documents by SimHash: fingerprints, exact comparison in tiles, and groups.

Only distinct fingerprints are compared.  They are cut into tiles of equal bit
count; two fingerprints within the radius can't differ more than that in their
bit counts, so other pairs of tiles are skipped.  A pair of tiles returns a
spanning forest of its links, never all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from tidemark.llm.blocks import with_columns
from tidemark.llm.components import components, merge_labels
from tidemark.workspace import table_path

SHINGLE_WORDS = 4
RADIUS = 4
TILE = 4096
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash over word shingles, repeats included.

    ASCII letters are lower-cased and ASCII white space separates words.  A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)], np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    # eight one-byte counters to a word, emptied before one can overflow
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` as a signed long, in place of any column of that name.

    NULL and empty texts get fingerprint 0.
    """
    docs = docs.drop("fingerprint")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield with_columns(batch, names, fingerprint=np.array(prints, np.uint64).view(np.int64))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("fingerprint", LongType())]))


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles, or inside one if ``right`` is None."""
    nodes = left if right is None else np.concatenate([left, right])
    others, shift = (left, 0) if right is None else (right, len(left))
    labels = np.arange(len(nodes))
    step = max(1, (1 << 18) // max(1, len(others)))
    for first in range(0, len(left), step):
        differ = left[first : first + step, None] ^ others
        near = np.bitwise_count(differ.view(np.uint64)) <= radius  # of signed numbers it counts the magnitude's bits
        a, b = np.nonzero(near)
        merge_labels(labels, a + first, b + shift)
    child = np.flatnonzero(labels != np.arange(len(nodes)))
    return nodes[child], nodes[labels[child]]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``radius`` bits of each other, directly or in steps."""
    prints = prints.select("fingerprint").distinct().withColumn("bits", F.bit_count("fingerprint"))
    tiles_of = dict(prints.groupBy("bits").agg(F.ceil(F.count("*") / tile)).collect())  # 65 rows at most
    counts = F.create_map(*[F.lit(x) for kv in (tiles_of or {0: 1}).items() for x in kv])
    tiles = (
        prints.groupBy("bits", F.pmod(F.xxhash64("fingerprint"), counts[F.col("bits")]).alias("part"))
        .agg(F.collect_list("fingerprint").alias("prints"))  # about one tile: parts are dealt by hash
    )
    facing = tiles.select(
        F.col("prints").alias("left"), F.col("part").alias("from"), F.col("bits").alias("low"),
        F.explode(F.sequence("bits", F.col("bits") + radius)).alias("bits"),
    ).where(counts[F.col("bits")].isNotNull()).withColumn(
        "part", F.explode(F.sequence(F.when(F.col("bits") == F.col("low"), F.col("from")).otherwise(0), counts[F.col("bits")] - 1))
    )
    same = (F.col("bits") == F.col("low")) & (F.col("part") == F.col("from"))
    pairs = facing.join(tiles, ["bits", "part"]).select("left", F.when(~same, F.col("prints")).alias("right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1), strict=True):
                sides = [None if x.values is None else x.values.to_numpy(zero_copy_only=False) for x in (left, right)]
                a, b = tile_links(*sides, radius)
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    spread = prints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return pairs.repartition(4 * int(spread)).mapInArrow(run, "a long, b long")


def with_components(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Rows with a ``fingerprint`` and a ``doc_id``, and ``component_id``: the smallest doc_id linked to them.

    Rows with equal fingerprints are linked, those without words too.  Repeated
    rows stay.  In a group whose doc_ids are all NULL, component_id is NULL.
    ``prints`` is read more than once, so pass stored rows.
    """
    prints = prints.drop("component_id")
    own = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(fingerprint_links(own, radius)).withColumnRenamed("node", "fingerprint")
    own = own.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = own.groupBy("root").agg(F.min("first").alias("component_id"))
    found = own.join(named, "root").select("fingerprint", F.col("root").alias("component"), "component_id")
    return prints.drop("component").join(found, "fingerprint")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest doc_id stays, NULL last."""
    prints = with_fingerprints(docs, shingle_words).checkpoint()
    order = Window.partitionBy("component").orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    found = with_components(prints, radius).withColumn("_nth", F.row_number().over(order))
    return found.where("_nth = 1").select(docs.columns)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    prints = with_fingerprints(docs).drop("text").checkpoint()
    return with_components(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
