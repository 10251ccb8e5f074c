"""Approximate nearest neighbours by cosine, on robustly pruned directed graphs.

Distinct vectors are dealt by hash into shards of bounded size, and each shard
gets a graph: a greedy search from the middle proposes neighbours for a vector,
and relaxed distance pruning keeps those that no kept one stands in for.  A
beam search then queries every shard, in blocks of queries, and the best of all
shards are ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.workspace import table_path

NEAREST = 5
SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
DEGREE = 32
BEAM = 64
RELAXED = 1.2


def unit_rows(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(1, keepdims=True)  # else very large or small ones over- or underflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class PrunedGraph:
    """A directed graph over unit vectors, for greedy search from its middle."""

    def __init__(self, rows: np.ndarray, edges: np.ndarray | None = None, start: int | None = None):
        self.rows = rows.astype(np.float32)
        self.start = int((self.rows @ self.rows.mean(0)).argmax()) if start is None else start
        self.edges = self._build() if edges is None else edges

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the best vectors met, best first; -1 fills up.  All queries step together."""
        n, count = len(self.rows), len(queries)
        queries = queries.astype(np.float32)
        best = np.full((count, beam), -1)
        score = np.full((count, beam), -np.inf, np.float32)
        best[:, 0], score[:, 0] = self.start, queries @ self.rows[self.start]
        opened, seen = np.zeros((count, beam), bool), np.zeros((count, n), bool)
        seen[:, self.start] = True
        active = np.arange(count)
        while active.size:
            fresh = ~opened[active] & (best[active] >= 0)
            going = fresh.any(1)
            active, fresh = active[going], fresh[going]
            if not active.size:
                break
            pick = fresh.argmax(1)  # the nearest one not opened yet
            opened[active, pick] = True
            near = self.edges[best[active, pick]]
            new = (near >= 0) & ~seen[active[:, None], near]
            seen[active[:, None], np.where(new, near, self.start)] = True
            cosines = np.where(new, np.einsum("qd,qed->qe", queries[active], self.rows[near]), -np.inf).astype(np.float32)
            every = np.concatenate([score[active], cosines], 1)
            order = np.argsort(-every, axis=1, kind="stable")[:, :beam]
            take = lambda a, b: np.take_along_axis(np.concatenate([a, b], 1), order, 1)
            opened[active] = take(opened[active], np.zeros_like(new))
            best[active] = np.where(np.isneginf(kept := np.take_along_axis(every, order, 1)), -1, take(best[active], near))
            score[active] = kept
        return best, score

    def _prune(self, own: int, others: np.ndarray) -> np.ndarray:
        """Nearest first, keep those not much nearer to a kept one than to the vector itself."""
        others = np.unique(others[(others >= 0) & (others != own)])
        away = 1 - self.rows[others] @ self.rows[own]
        order = np.argsort(away, kind="stable")
        others, away = others[order], away[order]
        between = 1 - self.rows[others] @ self.rows[others].T
        open_, kept = np.ones(len(others), bool), []
        while len(kept) < DEGREE and open_.any():
            nearest = int(open_.argmax())
            kept.append(nearest)
            open_ &= RELAXED * between[nearest] > away
            open_[nearest] = False
        return others[kept]

    def _build(self) -> np.ndarray:
        n = len(self.rows)
        rng = np.random.default_rng(5)
        self.edges = rng.integers(0, n, (n, min(DEGREE, n)))
        if n <= DEGREE:
            return np.tile(np.arange(n), (n, 1))
        order = rng.permutation(n)
        for first in range(0, n, 512):
            batch = order[first : first + 512]
            found, _ = self.search(self.rows[batch])
            incoming: dict[int, list[int]] = {}
            for own, near in zip(batch.tolist(), found):
                self._set(own, kept := self._prune(own, np.concatenate([near, self.edges[own]])))
                for other in kept.tolist():
                    incoming.setdefault(other, []).append(own)
            for other, new in incoming.items():
                self._set(other, self._prune(other, np.concatenate([self.edges[other], new])))
        return self.edges

    def _set(self, own: int, near: np.ndarray) -> None:
        self.edges[own] = -1
        self.edges[own, : len(near)] = near


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without NULL ids and vectors that are NULL, empty, zero or not finite throughout."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    embedding = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", embedding.alias("embedding")).where("vec_id is not null and size(embedding) > 0")
    return rows.where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, shard: int = SHARD_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query the ``k`` nearest found among ``vectors`` but itself.

    Both have vec_id and embedding; unusable vectors take no part.  Equal
    vectors share a place in the graph, and ties go to smaller ids.  Vectors
    are compared with those of their own length only.
    """
    spark = vectors.sparkSession
    order = Window.partitionBy("embedding").orderBy("vec_id")
    rows = usable_vectors(vectors).distinct().withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
    places = rows.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))  # k + 1 ids at most
    places = places.withColumn("length", F.size("embedding")).checkpoint()
    lengths = {n: -(-count // shard) for n, count in places.groupBy("length").count().collect()}
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shards = F.create_map(*[F.lit(x) for pair in lengths.items() for x in pair])[F.col("length")]

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rows = unit_rows(group["embedding"])
        graph = PrunedGraph(rows)
        return pd.DataFrame({
            "length": [key[0]], "shard": [key[1]], "rows": [rows.tobytes()], "ids": [list(group["ids"])],
            "edges": [graph.edges.astype(np.int32).tobytes()], "start": [graph.start],
        })

    dealt = places.withColumn("shard", F.pmod(F.xxhash64("embedding"), shards).cast("int"))
    graphs = dealt.groupBy("length", "shard").applyInPandas(
        build, "length int, shard int, rows binary, ids array<array<long>>, edges binary, start int"
    ).checkpoint()

    asked = usable_vectors(queries).distinct().withColumn("length", F.size("embedding")).where(shards.isNotNull())
    blocks = F.greatest(F.lit(1), F.ceil(F.lit(asked.count()) / BLOCK_QUERIES))
    blocks = asked.groupBy("length", F.pmod(F.xxhash64("vec_id"), blocks).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("asked")  # about one block
    )
    facing = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), shards.cast("int") - 1)))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                rows = np.frombuffer(row.rows).reshape(-1, row.length)
                graph = PrunedGraph(rows, np.frombuffer(row.edges, np.int32).reshape(len(rows), -1), row.start)
                queries = unit_rows([q["embedding"] for q in row.asked])
                found, _ = graph.search(queries)
                out = []
                for query, unit, near in zip(row.asked, queries, found):
                    near = near[near >= 0]
                    exact = np.round(rows[near] @ unit, 15)  # equal to the last digits is a tie
                    best = np.argsort(-exact, kind="stable")[: k + 1]
                    best = np.flatnonzero(exact >= exact[best[-1]])
                    options = sorted((-exact[i], v) for i in best for v in row.ids[near[i]] if v != query["vec_id"])
                    out += [(query["vec_id"], v, -s) for s, v in options[:k]]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    # a merge join, as Spark can't tell how large the graphs are and would gather all of them on the driver;
    # blocks come to the graph of each shard, so that no graph is copied for every block
    met = facing.hint("merge").join(graphs, ["length", "shard"]).select("length", "rows", "ids", "edges", "start", "asked")
    met = met.mapInPandas(ask, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id."""
    vectors = spark.read.parquet(table_path(source_dir, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
