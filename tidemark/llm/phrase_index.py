"""Benchmark decontamination with a distributed positional inverted index.

The index has one row for each segment of the training documents: its terms,
and for each term the sorted positions of its words.  A phrase is found by
intersecting its terms' lists, each shifted by the term's place in the phrase,
from the term that is rarest in the whole corpus on.  Segments are searched
where they lie; no posting is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import text_blocks
from tidemark.workspace import table_path

WINDOW_WORDS = 10
SLACK_WORDS = 2
GAP = 64  # positions left free between documents; a phrase and its slack must fit in
#: Windows searched for at once, about 0.5 KB each; a larger benchmark is searched part by part.
PART_WINDOWS = 200_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WORDS_SQL = r"[^\x{00}-\x{2F}\x{3A}-\x{60}\x{7B}-\x{7F}]+"  # the same characters


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; A-Z in lower case."""
    return _WORD.findall((text or "").encode().lower())


def windows(items: list[tuple[object, str | None]], size: int = WINDOW_WORDS) -> dict[tuple[bytes, ...], set]:
    """Each run of ``size`` words of the items with the ids of its items; a shorter item is one run."""
    found: dict[tuple[bytes, ...], set] = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            found.setdefault(tuple(own[i : i + size]), set()).add(item)
    return found


def build_index(docs: DataFrame, terms: set[bytes]) -> DataFrame:
    """Postings of ``terms`` over whole texts, a row for each segment.

    ``segment`` numbers it; ``doc_ids``, ``starts`` and ``sizes`` give a segment's documents, the
    position of each one's first word and its number of words; ``terms``,
    ``counts`` and ``postings`` (32-bit positions, end to end) its lists.
    Positions skip GAP places between documents, so that no phrase spans two.
    """
    numbers = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(sorted(terms))})  # a vocabulary
    docs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        for rows, _, _ in text_blocks(batches):
            found, sizes = [], []
            for text in rows.column("text").to_pylist():
                own = words(text)
                found.append(np.fromiter((number(w, -1) for w in own), np.int32, len(own)))
                sizes.append(len(own))
            ids = np.concatenate(found)
            starts = np.cumsum(sizes) - sizes
            at = np.arange(len(ids), dtype=np.int32) + np.repeat(np.arange(len(sizes), dtype=np.int32) * GAP, sizes)
            known = np.flatnonzero(ids >= 0)
            order = known[np.argsort(ids[known], kind="stable")]
            terms_here, counts = np.unique(ids[order], return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "doc_ids": one_list(rows.column("doc_id")),
                "starts": one_list(pa.array(starts + np.arange(len(sizes)) * GAP)),
                "sizes": one_list(pa.array(sizes, pa.int64())),
                "terms": one_list(pa.array(terms_here)),
                "counts": one_list(pa.array(counts)),
                "postings": [at[order].astype("<i4").tobytes()],
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    segments = docs.mapInArrow(
        run,
        f"doc_ids array<{kind}>, starts array<long>, sizes array<long>, terms array<int>, counts array<long>, postings binary",
    )
    return segments.withColumn("segment", F.monotonically_increasing_id()).checkpoint()


def one_list(values: pa.Array) -> pa.Array:
    """A column of one row that holds all values as a list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


class Segment:
    """One row of the index, opened for searching."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, postings: bytes):
        ends = np.cumsum(counts)
        at = np.frombuffer(postings, "<i4")
        self.lists = {t: at[e - n : e] for t, n, e in zip(terms.tolist(), counts.tolist(), ends.tolist())}

    def occurrences(self, phrase: list[tuple[int, int]], slack: int = 0) -> np.ndarray:
        """Positions at which a phrase begins; its (term, place) pairs come rarest first.

        With slack, every term may stand that many words off its place.
        """
        starts = None
        for term, place in phrase:
            if (own := self.lists.get(term)) is None:
                return np.zeros(0, np.int32)
            if starts is None:
                starts = own - np.int32(place)
                continue
            slot = np.searchsorted(own, starts + np.int32(place - slack))
            near = own[np.minimum(slot, len(own) - 1)]
            starts = starts[np.abs(near - starts - np.int32(place)) <= slack]
            if not len(starts):
                break
        return starts


def search(index: DataFrame, phrases: dict[tuple[bytes, ...], set], terms: set[bytes], slack: int = SLACK_WORDS) -> DataFrame:
    """Per document, which its segment and place there tell apart: ``n_words``, ``spans`` of hit words (first, after last), ``items`` whose phrases
    occur exactly, and ``near_items`` whose words occur within ``slack`` words of their places."""
    number = {t: i for i, t in enumerate(sorted(terms))}
    counted = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts"))
    frequency = dict(counted.collect())  # one number for each benchmark term
    ready: dict[int, list] = {}  # by rarest term: where it is missing, the phrase is as well
    for phrase, items in phrases.items():
        pairs = sorted(((number[w], i) for i, w in enumerate(phrase)), key=lambda p: (frequency.get(p[0], 0), p[1]))
        if frequency.get(pairs[0][0]):
            ready.setdefault(pairs[0][0], []).append((pairs, len(phrase), sorted(items, key=str)))
    shared = index.sparkSession.sparkContext.broadcast(ready)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = lambda name: batch.column(name)[row].values
                starts, sizes = (part(n).to_numpy(zero_copy_only=False) for n in ("starts", "sizes"))
                segment = Segment(*(part(n).to_numpy(zero_copy_only=False) for n in ("terms", "counts")), batch.column("postings")[row].as_py())
                spans, items, near = ([[] for _ in starts] for _ in range(3))
                here = (p for term in segment.lists if term in shared.value for p in shared.value[term])
                for phrase, length, ids in here:
                    close = segment.occurrences(phrase, slack)
                    if not len(close):
                        continue
                    for doc in np.unique(np.searchsorted(starts, close + slack, "right") - 1).tolist():
                        near[doc] += ids
                    exact = segment.occurrences(phrase)
                    for doc, at in zip((np.searchsorted(starts, exact, "right") - 1).tolist(), exact.tolist()):
                        spans[doc].append((at - int(starts[doc]), at - int(starts[doc]) + length))
                        items[doc] += ids
                names = lambda lists: pa.array([sorted(set(map(str, x))) for x in lists], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("segment")[row].as_py()] * len(sizes), pa.int64()), pa.array(range(len(sizes)), pa.int32()),
                        part("doc_ids"), pa.array(sizes),
                        pa.array([[{"first": a, "after": b} for a, b in joined(s)] for s in spans], SPANS),
                        names(items), names(near),
                    ],
                    names=["segment", "place", "doc_id", "n_words", "spans", "items", "near_items"],
                )

    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.mapInArrow(
        run,
        f"segment long, place int, doc_id {kind}, n_words long, spans array<struct<first:long,after:long>>, items array<string>, near_items array<string>",
    )


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans made one, in order."""
    out: list[tuple[int, int]] = []
    for first, after in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(after, out[-1][1]))
        else:
            out.append((first, after))
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, part_windows: int = PART_WINDOWS) -> DataFrame:
    """For every row of ``docs``: doc_id, n_words, n_hit (words inside benchmark windows), items, near_items.

    A window is ``size`` words of an item in a row, or all of a shorter one.
    NULL texts have no words and items without words match nothing; repeated
    rows are searched alike.  Item ids are returned as text, NULL as "".
    doc_id may be of any type.  A benchmark of more than ``part_windows`` words
    is searched in parts, with the same result.
    """
    if size + SLACK_WORDS > GAP:
        raise ValueError(f"windows may have {GAP - SLACK_WORDS} words at most")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    found_words = F.regexp_extract_all(lower, F.lit(_WORDS_SQL), F.lit(0))
    terms = {w for (text,) in items.select(F.explode(found_words)).distinct().collect() for w in words(text)}
    parts = -(-(items.agg(F.sum(F.size(found_words))).first()[0] or 1) // part_windows)
    index, found = build_index(docs, terms), None
    for part in range(parts):
        phrases = windows(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect(), size)
        hits = search(index, phrases, terms)
        found = hits if found is None else found.unionByName(hits)
    if parts > 1:
        every = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
        found = found.groupBy("segment", "place", "doc_id", "n_words").agg(*map(every, ("spans", "items", "near_items")))
    step = lambda done, span: F.struct(
        F.greatest(done["upto"], span["after"]).alias("upto"),
        (done["hit"] + F.greatest(F.lit(0), span["after"] - F.greatest(done["upto"], span["first"]))).alias("hit"),
    )
    nothing = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("hit"))
    hit = F.aggregate(F.array_sort("spans"), nothing, step, lambda done: done["hit"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.array_sort("items").alias("items"), F.array_sort("near_items").alias("near_items"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows in which a benchmark window occurs."""
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))  # doc_id may be NULL or repeat
    hits = contamination(docs.select(key.alias("doc_id"), "text"), benchmark)
    hits = hits.where("n_hit > 0").select("doc_id.*").distinct().toDF("_id", "_hash")
    return docs.join(hits, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left_anti")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    found = contamination(docs, spark.read.parquet(table_path(source_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
