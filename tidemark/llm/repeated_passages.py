"""Removal of long byte strings that occur more than once in a corpus.

Places that may lie in a repeat are found first: every window of the given
length has an anchor, its 264-byte gram of least hash, and equal windows have
equal anchors.  Only the surroundings of anchors that repeat are then indexed,
equal ones once.  The index of a group of surroundings is a run-compressed
Burrows-Wheeler transform: between the ends of its runs, the longest match of a
place with any other is that of the place before, less one.  So the matches
sampled at run ends, streamed along the text, cover every long match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import text_blocks
from tidemark.workspace import new_run_folder, table_path

LENGTH = 400
GRAM = 264
GROUP_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = 7  # of nine bits each, in one sorting key


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM):
    """(text number, place, hash of gram, hash of surroundings) of the anchors in a block of texts."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64)])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    digest = lambda a, b: _mixed((sums[b] - sums[a]) * back[a])
    grams = _mixed((sums[gram:] - sums[:-gram]) * back[: len(data) - gram + 1])
    bits = np.uint64(len(data).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)  # of equal ones the first
    reach, wide = 1, length - gram + 1
    while reach < wide:
        step = min(reach, wide - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    within = text[: len(least)] == text[length - 1 :]  # windows that end in the text they begin in
    least = least[within]
    place = (least[np.append(True, least[1:] != least[:-1])[: len(least)]] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    place = np.unique(place)
    owner = text[place]
    first, after = surroundings(place, offsets[owner], offsets[owner + 1], length, gram)
    around = _mixed(digest(first, after) ^ (place - first).astype(np.uint64))
    return owner, place - offsets[owner], grams[place].view(np.int64), around.view(np.int64)


def surroundings(place, start, end, length: int = LENGTH, gram: int = GRAM):
    """Where the windows begin and end that may have the anchor at ``place``."""
    return np.maximum(start, place - (length - gram)), np.minimum(end, place + length)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class RunIndex:
    """Run-compressed transform of several pieces of text, with the matches at its run ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        """``data``: the pieces end to end; ``bounds``: their n+1 offsets."""
        self.data, n = data, len(data)
        piece = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        self.end = bounds[1:][piece]
        symbols = np.zeros(n + _SYMBOLS, np.int64)
        symbols[:n] = data.astype(np.int64) + 1
        key = np.zeros(n, np.int64)
        places = np.arange(n)
        for i in range(_SYMBOLS):
            key = key * 512 + np.where(places + i < self.end, symbols[i : n + i], 0)
        order, ranks = self._sorted(key)
        self.levels, span, longest = [(_SYMBOLS, ranks)], _SYMBOLS, int(np.diff(bounds).max(initial=0))
        while span < longest and ranks.max() < n - 1:
            later = places + span
            # past its end a piece is smaller than any other text, and differs from other ends
            follow = np.where(later < self.end, ranks[np.minimum(later, n - 1)] + len(bounds), piece)
            order, ranks = self._sorted(ranks.astype(np.int64) * (n + len(bounds)) + follow)
            span *= 2
            self.levels.append((span, ranks))
        before = np.where(places == bounds[piece], -1 - piece, data[places - 1].astype(np.int64))[order]
        heads = np.flatnonzero(before[1:] != before[:-1]) + 1  # where a run of the transform begins
        self.head, self.above = order[heads], order[heads - 1]
        self.match = self._common(self.head, self.above)

    @staticmethod
    def _sorted(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(key)
        ranks = np.empty(len(key), np.int32)
        ranks[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        return order, ranks

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of the texts from a and b on, within their pieces."""
        most = np.minimum(self.end[a] - a, self.end[b] - b)
        done, last = np.zeros(len(a), np.int64), len(self.end) - 1
        for span, ranks in [*self.levels[::-1], *[(1, None)] * (_SYMBOLS - 1)]:
            x, y = np.minimum(a + done, last), np.minimum(b + done, last)
            same = (self.data[x] == self.data[y]) if ranks is None else ranks[x] == ranks[y]
            done = np.where(same & (done < most), done + span, done)
        return np.minimum(done, most)

    def repeats(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of matches at least ``length`` long: they cover all places of such matches."""
        long = self.match >= length
        starts = np.concatenate([self.head[long], self.above[long]])
        return starts, starts + np.tile(self.match[long], 2)


def union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans made one, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    opens = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    return starts[opens], ends[np.append(opens[1:], True)[: len(starts)]]


def _repeats_in_group(group: pd.DataFrame) -> pd.DataFrame:
    """Per surroundings, the repeated spans inside, relative to their anchor."""
    group = group.drop_duplicates(["gram", "around"])  # repeated rows of a document
    group = group.sort_values(["key", "first"], kind="stable").reset_index(drop=True)
    first, size = group["first"].to_numpy(), group["around_text"].str.len().to_numpy()
    # overlapping surroundings in one text are one piece, so that no place is there twice
    key = group["key"].to_numpy()
    pieces, bounds, at, upto = [], [0], np.zeros(len(group), np.int64), -1
    for i, text in enumerate(group["around_text"]):
        if not i or key[i] != key[i - 1] or first[i] >= upto:
            bounds.append(bounds[-1])
            upto = first[i]
        at[i] = bounds[-1] - (upto - first[i])
        if first[i] + size[i] > upto:
            pieces.append(text[upto - first[i] :])
            bounds[-1] += first[i] + size[i] - upto
            upto = first[i] + size[i]
    index = RunIndex(np.frombuffer(b"".join(pieces), np.uint8), np.array(bounds))
    starts, ends = index.repeats(LENGTH)
    # a match that ends no later than one that began before it adds nothing
    order = np.lexsort((-ends, starts))
    starts, ends = starts[order], ends[order]
    new = np.append(True, ends[1:] > np.maximum.accumulate(ends)[:-1])[: len(ends)]
    starts, ends = starts[new], ends[new]
    low, high = np.searchsorted(ends, at + LENGTH), np.searchsorted(starts, at + size - LENGTH, "right")
    spans = []
    for i in range(len(group)):
        a, b = np.maximum(starts[low[i] : high[i]], at[i]), np.minimum(ends[low[i] : high[i]], at[i] + size[i])
        whole = b - a >= LENGTH  # a window that leaves the surroundings may differ where they repeat
        a, b = union(a[whole], b[whole])
        shift = at[i] + group["lead"][i]
        spans.append([{"from": int(x - shift), "upto": int(y - shift)} for x, y in zip(a, b)])
    return pd.DataFrame({"gram": group["gram"], "around": group["around"], "spans": spans})


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    Bytes go that are covered by a LENGTH-byte string which also starts
    anywhere else, in the same text or another; ``kept`` joins the others.
    Strings are judged on the texts as given.  NULL counts as empty; of
    repeated rows each repeats the other.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            owner, place, gram, around = anchors(data, offsets)
            keys = rows.column("key").to_numpy()[owner]
            yield pa.RecordBatch.from_pydict({"key": keys, "place": place, "gram": gram, "around": around})

    folder = new_run_folder(spark, "anchors")
    docs.select("key", "text").mapInArrow(find, "key long, place long, gram long, around long").write.parquet(f"{folder}/all")
    found = spark.read.parquet(f"{folder}/all")
    grams = found.groupBy("gram").agg(F.count("*").alias("times"), F.min("around").alias("low"), F.max("around").alias("high"))
    grams = grams.where("times > 1").select("gram", F.expr("low <> high").alias("differ"))
    found.join(grams, "gram").write.parquet(f"{folder}/repeated")
    found = spark.read.parquet(f"{folder}/repeated")

    around = found.groupBy("gram", "around").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "place")).alias("one"), F.max("differ").alias("differ")
    ).select("gram", "around", "times", "differ", "one.*")
    kinds = found.where("differ").agg(F.approx_count_distinct(F.xxhash64("gram", "around"))).first()[0]
    groups = max(1, -(-kinds * (2 * LENGTH - GRAM) // GROUP_BYTES))
    first = F.greatest(F.lit(0), F.col("place") - (LENGTH - GRAM))
    size = F.col("place") + LENGTH - first
    texts = around.where("differ").join(docs, "key").select(
        "gram", "around", "key", "doc_id", first.alias("first"), (F.col("place") - first).alias("lead"),
        F.substring(F.col("text").cast("binary"), (first + 1).cast("int"), size.cast("int")).alias("around_text"),
    )
    spans_type = "array<struct<from:long,upto:long>>"
    partly = texts.groupBy(F.pmod("gram", F.lit(groups)).alias("group")).applyInPandas(
        _repeats_in_group, f"gram long, around long, spans {spans_type}"
    ).where("size(spans) > 0")
    # surroundings that occur twice repeat as a whole
    before = F.least(F.col("place"), F.lit(LENGTH - GRAM))
    wholly = around.where("times > 1").select("gram", "around", (-before).alias("from"))
    spans = partly.select("gram", "around", F.explode("spans").alias("s")).select("gram", "around", "s.*")
    spans = spans.unionByName(wholly.withColumn("upto", F.lit(LENGTH).cast("long")))
    marks = found.join(spans, ["gram", "around"]).groupBy("key").agg(
        F.collect_set(F.struct((F.col("place") + F.col("from")).alias("from"), (F.col("place") + F.col("upto")).alias("upto"))).alias("marks")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, marks in zip(*(batch.column(c) for c in ("doc_id", "text", "marks"))):
                data = (text.as_py() or "").encode()
                spans = marks.values
                a, b = (spans.field(i).to_numpy() for i in (0, 1)) if spans is not None else (np.zeros(0, np.int64),) * 2
                a, b = union(a, np.minimum(b, len(data)))
                edges = [0, *np.stack([a, b], 1).ravel().tolist(), len(data)]
                kept = b"".join(data[x:y] for x, y in zip(edges[::2], edges[1::2]))
                out.append((doc, len(data), len(data) - len(kept), len(a), kept))
            ids, *rest = zip(*out) if out else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(rest, (pa.int64(),) * 3 + (pa.binary(),)))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(marks, "key", "left").select("doc_id", "text", "marks").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
