"""Document quality by a vote of the nearest labelled documents.

A document is a row of term frequencies; the terms are runs of character kinds
(letters, capitals, digits, spaces, marks) and repeated words, which tell
prose from shouting, tables and filler in any language.  A truncated singular
value decomposition of the labelled rows gives a latent space; the labelled
vectors in it are a small table of bounded size that every task holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.blocks import text_blocks, with_columns
from tidemark.llm.labelled import held_out, training_texts
from tidemark.workspace import table_path

NEIGHBOURS = 25
DIMENSIONS = 32
KEEP_FROM = 0.3

# Kinds of bytes: 0 letter, 1 capital, 2 digit, 3 space, 4 line end,
# 5 punctuation of sentences, 6 exclamation mark, 7 any other mark.
_KIND = np.full(256, 7, np.int16)
_KIND[128:] = _KIND[97:123] = 0
_KIND[65:91], _KIND[48:58], _KIND[32], _KIND[10], _KIND[33] = 1, 2, 3, 4, 6
for _c in b".,;:?'\"-()":
    _KIND[_c] = 5
KIND_TERMS = 8**4
TERMS = KIND_TERMS + 2


def term_frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of each text's term shares; texts end with a line end.

    The last two terms are a word that equals the one before it, and one that doesn't.
    """
    texts = len(offsets) - 1
    kinds = _KIND[data]
    owner = np.repeat(np.arange(texts, dtype=np.int32), np.diff(offsets))
    counts = np.zeros((texts, TERMS), np.float32)
    if len(data) >= 4:
        grams = ((kinds[:-3] * 8 + kinds[1:-2]) * 8 + kinds[2:-1]) * 8 + kinds[3:]
        whole = owner[:-3] == owner[3:]
        cells = owner[:-3][whole].astype(np.int64) * KIND_TERMS + grams[whole]
        counts[:, :KIND_TERMS] = np.bincount(cells, minlength=texts * KIND_TERMS).reshape(texts, KIND_TERMS)
        counts[:, :KIND_TERMS] /= np.maximum(counts[:, :KIND_TERMS].sum(1, keepdims=True), 1)
    gaps = np.flatnonzero((kinds == 3) | (kinds == 4))
    if len(gaps) > 1:
        sums = np.concatenate([[0], np.cumsum(data.astype(np.int64) * (data.astype(np.int64) + 77))])
        starts, ends = np.concatenate([[0], gaps[:-1] + 1]), gaps
        sizes, sums = ends - starts, sums[ends] - sums[starts]
        same = (sizes[1:] == sizes[:-1]) & (sums[1:] == sums[:-1]) & (sizes[1:] > 0)
        for term, hit in ((KIND_TERMS, same), (KIND_TERMS + 1, ~same)):
            counts[:, term] = np.bincount(owner[starts[1:][hit]], minlength=texts)
        counts[:, KIND_TERMS:] /= np.maximum(counts[:, KIND_TERMS:].sum(1, keepdims=True), 1)
    return np.sqrt(counts)


class NeighbourVote:
    """Labelled vectors in latent space, and the map into it."""

    def __init__(self, basis: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        self.basis, self.vectors, self.labels = basis, vectors, labels

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], dimensions: int = DIMENSIONS):
        """Truncated decomposition of the labelled rows by randomised subspace iteration."""
        if not texts:
            return cls(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
        batch = pa.RecordBatch.from_pydict({"text": texts})
        rows = np.concatenate([term_frequencies(d, o) for _, d, o in text_blocks([batch], tail="\n")])
        basis = np.random.default_rng(7).normal(size=(TERMS, min(dimensions, len(texts)))).astype(np.float32)
        for _ in range(6):
            basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
        return cls(basis.astype(np.float32), _unit(rows @ basis), np.array(labels, np.float32))

    def score(self, rows: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors by cosine, weighted by closeness.

        All labelled vectors are compared.  Without any, the score is 0.5.
        """
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        cosines = _unit(rows @ self.basis) @ self.vectors.T
        k = min(neighbours, cosines.shape[1])
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        similar = np.take_along_axis(cosines, near, 1).astype(np.float64)
        weight = np.maximum(similar, 1e-6) ** 8
        return np.clip((weight * self.labels[near]).sum(1) / weight.sum(1), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality(docs: DataFrame, labels: DataFrame) -> NeighbourVote:
    """A vote fitted on a bounded sample of labelled documents."""
    sample = training_texts(docs, labels, "quality")
    return NeighbourVote.fit([t for t, _ in sample], [y for _, y in sample])


def score_texts(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """``docs`` with a ``score`` column in place of any column of that name.

    NULL and empty texts have no terms and get the vote of the nearest anyway;
    repeated rows and NULL ids are scored like any other.
    """
    docs = docs.drop("score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, tail="\n"):
            yield with_columns(rows, names, score=model.score(term_frequencies(data, offsets)))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled rows outside the held-out fold."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    model = fit_quality(docs, spark.read.parquet(table_path(source_dir, "labels")))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
