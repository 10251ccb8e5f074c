"""How text filters interact: what each removes in every order in which they could run.

A document's failures are one mask.  For a mask, every order and step has an
outcome: removed there or not.  All these outcomes are the fields of one big
integer, 64 bits each, so that adding the integers of a part's documents counts
every step at once, and no field can overflow into the next before 2**64
documents.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.workspace import new_run_folder, table_path

SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
MARKUP = r"[#$%&*|]"
COPIES = "E"
WATCHED = ("good", "toxic")

REPORT = """part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,
    good_lost long, toxic_lost long, shapley long"""


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text (NULL: empty) fails each filter that judges it alone.

    A: too few words; B: too few distinct ones; C: too many capitals; D: holds
    characters of markup.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.octet_length(F.regexp_replace(text, "[^A-Z]+", "")) > MOST_CAPITALS_PERCENT * F.char_length(text),
        "D": text.rlike(MARKUP),
    }


def judge(docs: DataFrame, failures: dict[str, Column]) -> DataFrame:
    """(doc_id, part, digest, mask) of ``docs``; the i-th of ``failures`` sets bit i of the mask."""
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())]
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.select("doc_id", "part", digest.alias("digest"), sum(bits, F.lit(0)).alias("mask"))


def count_masks(judged: DataFrame, copy: int) -> DataFrame:
    """(part, mask, good, toxic, count) of judged rows with these flags; copies get the mask bit ``copy``.

    Of rows equal in text, all but one with the smallest doc_id are copies; NULL
    ids are the largest.  The one comes from a minimum for each text, the number
    of all rows from plain counts, so no task gathers the copies of a text.
    """
    kind = ["part", "mask", *WATCHED]
    id_order = [F.col("doc_id").isNull().alias("last"), F.col("doc_id")]
    firsts = judged.groupBy("digest").agg(F.min(F.struct(*id_order, *kind)).alias("first")).select("first.*")
    firsts = firsts.groupBy(*kind).agg(F.count("*").alias("count"))
    as_copies = lambda rows, sign: rows.withColumns({"mask": F.col("mask") + copy, "count": sign * F.col("count")})
    every = as_copies(judged.groupBy(*kind).agg(F.count("*").alias("count")), 1)
    return every.unionByName(as_copies(firsts, -1)).unionByName(firsts).groupBy(*kind).agg(F.sum("count").alias("count"))


@cache
def orders_of(filters: int) -> np.ndarray:
    """Every order of so many filters, one in each row."""
    return np.array(list(permutations(range(filters))))


@cache
def packed_outcomes(filters: int) -> list[int]:
    """For each mask, an integer with a 64-bit field for every step of every order: 1 where the mask is removed."""
    orders, packed = orders_of(filters), []
    for mask in range(1 << filters):
        fails = (mask >> orders) & 1
        removed = (fails == 1) & (fails.cumsum(1) == 1)
        packed.append(int.from_bytes(removed.astype("<u8").tobytes(), "little"))
    return packed


def unpack(total: int, filters: int) -> np.ndarray:
    """The fields of a sum of packed outcomes, with an order in each row."""
    orders = orders_of(filters)
    return np.frombuffer(total.to_bytes(8 * orders.size, "little"), "<i8").reshape(orders.shape)


def interactions(counts: DataFrame, filters: str) -> DataFrame:
    """One row for each part, order of ``filters`` (one letter each) and step, by ``REPORT``.

    ``counts`` is as ``count_masks`` gives it; a part has few rows there, as there
    are few masks.  All figures follow from what is removed at each step:
    a filter's failures are what it removes as the first, and those of it alone
    what it removes as the last.
    """
    n = len(filters)

    def report(group: pd.DataFrame) -> pd.DataFrame:
        packed = packed_outcomes(n)
        add = lambda rows: unpack(sum(packed[m] * c for m, c in zip(rows["mask"].tolist(), rows["count"].tolist())), n)
        removed, (good, toxic) = add(group), [add(group[group[w]]) for w in WATCHED]
        orders = orders_of(n)
        by_filter = lambda step: np.array([removed[orders[:, step] == f, step][0] for f in range(n)])[orders]
        shares = np.array([removed[orders == f].sum() for f in range(n)])[orders]
        columns = {
            "kept": group["count"].sum() - removed.cumsum(1), "removed": removed, "redundant": by_filter(0) - removed,
            "unique_fails": by_filter(n - 1), "good_lost": good, "toxic_lost": toxic, "shapley": shares,
        }
        names = ["".join(filters[f] for f in order) for order in orders.tolist()]
        out = {"part": group["part"].iloc[0], "filter_order": np.repeat(names, n), "step": np.tile(np.arange(1, n + 1), len(names))}
        return pd.DataFrame(out | {name: values.ravel() for name, values in columns.items()})

    return counts.groupBy("part").applyInPandas(report, REPORT)


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five filters over every document, for each source, with the good and toxic documents lost.

    Documents without a source form the part with the empty name.
    """
    labels = spark.read.parquet(table_path(source_dir, "labels")).where("quality = 1 or toxic = 1")
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    failures, folder = text_failures(F.col("text")), new_run_folder(spark, "filter_audit")
    judge(docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part")), failures).write.parquet(folder)
    judged = spark.read.parquet(folder).join(labels, "doc_id", "left").fillna(False, list(WATCHED))
    return interactions(count_masks(judged, 1 << len(failures)), "".join(failures) + COPIES)
