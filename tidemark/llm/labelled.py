"""Labelled documents for fitting classifiers: a held-out fold and a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SAMPLE_PER_CLASS = 1500


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS
) -> list[tuple[str, int]]:
    """(text, label) of at most ``per_class`` labelled rows of each class outside the held-out fold.

    Rows are picked by a hash of their id, so the same tables give the same
    sample.  NULL labels and ids, and texts that are NULL, teach nothing.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        known.select("doc_id", F.col(label).cast("int").alias(label)).distinct()
        .withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= per_class)
    )
    rows = (
        docs.select("doc_id", "text").where(F.col("text").isNotNull())
        .join(F.broadcast(picked), "doc_id")  # at most two times per_class ids
        .orderBy("_n", label, "text")
        .select("text", label)
        .collect()
    )
    return [(r[0], r[1]) for r in rows]
