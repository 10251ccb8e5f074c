"""Toxicity scores from subword embeddings.

A text is the average of the vectors of its words' character n-grams, put
through a linear softmax.  Vectors and softmax are trained jointly.  An unseen
misspelling shares most n-grams with the words it is made from, and so their
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import text_blocks, with_columns
from tidemark.llm.labelled import held_out, training_texts
from tidemark.workspace import table_path

NGRAMS = (3, 4, 5)
BUCKET_BITS = 16
DIMENSIONS = 4
SAMPLE_PER_CLASS = 5000

# Letters of any script, digits and apostrophes make words; the rest separates
# them and is one symbol.
_SYMBOL = np.full(256, 32, np.uint32)
_SYMBOL[128:] = np.arange(128, 256)
for _c in b"abcdefghijklmnopqrstuvwxyz0123456789'":
    _SYMBOL[_c] = _c
_SYMBOL[65:91] = np.arange(97, 123)


def subwords(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: start positions and hashed buckets of the n-grams inside words.

    The separator before or after a word belongs to its n-grams and marks its ends.
    """
    codes = _SYMBOL[data]
    breaks = np.concatenate([[0], np.cumsum(codes == 32, dtype=np.int32)])
    for n in NGRAMS:
        size = len(codes) - n + 1
        if size <= 0:
            continue
        mixed = np.zeros(size, np.uint32)
        for i in range(n):
            mixed = (mixed ^ codes[i : i + size]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        inside = np.flatnonzero(breaks[n - 1 : n - 1 + size] == breaks[1 : 1 + size])
        yield inside, mixed[inside] >> np.uint32(32 - BUCKET_BITS)


class SubwordSoftmax:
    """The trained model: one weight per n-gram bucket, and a bias.

    The softmax is linear, so the score of an average of vectors is the average
    of the vectors' scores; scoring needs only those.
    """

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], steps: int = 900, batch: int = 128, rate: float = 0.3, decay: float = 0.02, least: int = 3):
        """Adam on the cross-entropy of both layers together, with a falling rate and decaying vectors.

        N-grams in fewer than ``least`` texts are too rare to learn from and count as neutral.
        """
        rng = np.random.default_rng(7)
        size = 1 << BUCKET_BITS
        seen = np.zeros(size, np.int64)
        for text in texts:
            seen[_bag(text)[0]] += 1
        known = seen >= least
        bags = [(ids[known[ids]], share[known[ids]]) for ids, share in map(_bag, texts)]
        y = np.array(labels, np.int64)
        params = [rng.normal(0, 0.1, (size, DIMENSIONS)), rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)]
        means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, 1 + (steps if texts else 0)):
            rows = rng.choice(len(texts), min(batch, len(texts)), replace=False)
            ids = np.concatenate([bags[r][0] for r in rows])
            share = np.concatenate([bags[r][1] for r in rows])
            row = np.repeat(np.arange(len(rows)), [len(bags[r][0]) for r in rows])
            vectors, softmax, bias = params
            hidden = np.stack(
                [np.bincount(row, share * vectors[ids, d], len(rows)) for d in range(DIMENSIONS)], 1
            )
            logits = hidden @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ softmax.T
            slopes = [
                np.stack([np.bincount(ids, share * back[row, d], size) for d in range(DIMENSIONS)], 1),
                hidden.T @ error,
                error.sum(0),
            ]
            for p, m, s, g in zip(params, means, squares, slopes, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p *= 1 - decay * rate * (len(p) == size)
                p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        vectors, softmax, bias = params
        toward = softmax[:, 1] - softmax[:, 0]
        vectors[~known] = 0
        return cls((vectors @ toward).astype(np.float32), float(bias[1] - bias[0]))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text of a block; a text without words gets the bias alone."""
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for at, bucket in subwords(data):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[bucket], dtype=np.float64)])
            bounds = np.searchsorted(at, offsets)
            total += np.diff(sums[bounds])
            count += np.diff(bounds)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -500, 500)))


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares of all its n-grams, in few bytes, as all texts learned from are held."""
    found = [b for _, b in subwords(np.frombuffer((text + "\n").encode(), np.uint8))]
    ids, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint32)]), return_counts=True)
    return ids.astype(np.uint16), (counts / max(1, counts.sum())).astype(np.float32)


def score_texts(docs: DataFrame, model: SubwordSoftmax) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, over its whole text.

    NULL and empty texts get the score of the bias; repeated rows and NULL ids
    are scored like any other, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, tail="\n"):
            yield with_columns(rows, ["doc_id"], score=model.score(data, offsets))

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled rows outside the held-out fold."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    sample = training_texts(docs, labels, "toxic", SAMPLE_PER_CLASS)
    model = SubwordSoftmax.fit([t for t, _ in sample], [y for _, y in sample])
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
