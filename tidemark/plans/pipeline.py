"""The incremental lakehouse: bronze, silver and gold for three feeds, then the summary.

Each stage is a run-to-completion stream with its own checkpoint, started only
after the stage it reads has finished:

* bronze: landed files -> append-only Parquet (declared types, rescued values,
  lineage); a rerun over the same files adds nothing;
* silver: new bronze rows -> keyed table with change rows (items: first
  arrival wins for good; returns: first raw line, then last per parsed key;
  shipments: last arrival wins);
* gold: silver change rows (inserts and post-images, newest per key) ->
  enriched keyed table;
* summary: trailing-window refresh of the daily sales totals.

Keyed tables are partitioned by a range of the order id, which never changes
for a key and grows with time, so an increment rewrites only the few
partitions its keys fall in.
"""

from __future__ import annotations

import fnmatch
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.dedup import first_per_key, last_per_key
from tidemark.operators.keyed_table import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    DELETED,
    INSERT,
    PRE,
    KeyedTable,
    drop_change_columns,
    id_ranges,
    newest_change_per_key,
)
from tidemark.plans import items, returns, shipments, summary
from tidemark.plans.archive import HeaderedTable
from tidemark.sources.feeds import BRONZE_ARRIVAL, LINEAGE, ORDER_ITEMS, RETURN_LINES, SHIPMENT_LINES, Feed
from tidemark.sources.headered import csv_line_stream
from tidemark.sources.landing import landed_stream
from tidemark.streaming.runner import append_sink, pin_schema, run_available, stream_table, upsert_sink

DEFAULT_RANGE = 1_000_000

_TO_BRONZE = {
    ORDER_ITEMS.name: items.to_bronze,
    RETURN_LINES.name: returns.to_bronze,
    SHIPMENT_LINES.name: shipments.to_bronze,
}


def glob_regex(pattern: str) -> str:
    """A file-name glob as an anchored regular expression on the base name."""
    body = fnmatch.translate(pattern)
    body = re.sub(r"^\(\?s:(.*)\)\\Z$", r"\1", body)
    return f"(^|/){body}$"


def enrich_changes(changes: DataFrame, keys, enrich) -> DataFrame:
    """Gold rows from the newest silver change of each key; ``_deleted`` marks keys that are gone."""
    newest = changes.where(F.col(CHANGE_TYPE) != PRE)
    if changes.select(COMMIT_VERSION).distinct().count() > 1:  # a single commit has one such row per key
        newest = newest_change_per_key(newest, keys)
    newest = newest.withColumn(DELETED, F.col(CHANGE_TYPE) == DELETE)
    return enrich(drop_change_columns(newest), keep=(DELETED,))


@dataclass
class Lakehouse:
    """Paths and stages of one lakehouse below ``root`` (shared storage)."""

    spark: SparkSession
    root: str
    range_width: int = DEFAULT_RANGE
    gold_names: Mapping[str, str] = field(default_factory=dict)  # of gold tables that aren't named as their feed

    # ---------------------------------------------------------------- places
    def bronze_path(self, feed: Feed) -> str:
        return f"{self.root}/bronze/{feed.name}"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/_checkpoints/{stage}"

    def silver(self, feed: Feed) -> KeyedTable:
        keys = {"order_items": items.KEYS, "returns": returns.KEYS, "shipments": shipments.KEYS}[feed.name]
        return KeyedTable(self.spark, f"{self.root}/silver/{feed.name}", keys, id_ranges("order_id", self.range_width))

    def seen_return_lines(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/silver/_seen_returns", returns.RAW_KEYS,
            id_ranges("order_id", self.range_width),
        )

    def gold(self, feed: Feed) -> KeyedTable:
        path = f"{self.root}/gold/{self.gold_names.get(feed.name, feed.name)}"
        if feed.name == "order_items":
            return KeyedTable(self.spark, path, items.GOLD_KEYS, id_ranges("transaction_id", self.range_width))
        keys = {"returns": returns.KEYS, "shipments": shipments.GOLD_KEYS}[feed.name]
        return KeyedTable(self.spark, path, keys, id_ranges("order_id", self.range_width))

    def summary_table(self) -> KeyedTable:
        return summary.summary_table(self.spark, f"{self.root}/gold/daily_summary")

    # ------------------------------------------------------------- withdrawn
    @property
    def withdrawn_path(self) -> str:
        return f"{self.root}/withdrawn"

    def withdrawn(self) -> DataFrame | None:
        """(source_file, feed) of the landed files that were taken back, if any."""
        try:
            return self.spark.read.parquet(self.withdrawn_path)
        except AnalysisException:
            return None

    def standing(self, feed: Feed, rows: DataFrame, file: str = "file_path") -> DataFrame:
        """``rows`` of ``feed`` without those of withdrawn files."""
        if (files := self.withdrawn()) is None:
            return rows
        files = files.where(F.col("feed") == feed.name)
        return rows.join(files, rows[file] == files["source_file"], "left_anti")

    # ---------------------------------------------------------------- bronze
    def ingest(
        self, feed: Feed, landing: str, file_glob: str = "*", source_glob: str | None = None,
        fmt: str = "parquet", landing_root: str | None = None,
    ) -> None:
        """Append newly landed lines of ``feed`` to its bronze table.

        ``file_glob`` selects landing files by name; ``source_glob`` selects
        landed lines by the name of the file they were landed in.  ``fmt`` is
        'parquet' for landed-line records or 'csv' for plain CSV files.  These
        are read by their own headers, and their lineage paths are made relative
        to ``landing_root``.
        """
        ckpt = self.checkpoint(f"bronze_{feed.name}")
        schema = pin_schema(self.spark, ckpt, feed.schema)
        if fmt == "csv":
            columns = T.StructType([f for f in schema.fields if f.name not in LINEAGE])
            landed = HeaderedTable(self.spark, f"{self.root}/landed/{feed.name}", columns)
            landed.take(csv_line_stream(self.spark, landing, file_glob, landing_root))
            stream = landed.stream()
        elif fmt == "parquet":
            stream = landed_stream(self.spark, landing, schema, file_glob)
        else:
            raise ValueError(f"unknown landing format {fmt!r}")
        if source_glob is not None:
            stream = stream.where(F.col("source_file").rlike(glob_regex(source_glob)))
        stream = self.standing(feed, stream, "source_file")
        append_sink(_TO_BRONZE[feed.name](stream), self.bronze_path(feed), ckpt)

    def bronze(self, feed: Feed) -> DataFrame:
        return self.standing(feed, self.spark.read.parquet(self.bronze_path(feed)))

    def bronze_stream(self, feed: Feed) -> DataFrame:
        """Bronze rows appended since the reading stage's last run."""
        return self.standing(feed, stream_table(self.spark, self.bronze_path(feed)))

    # ---------------------------------------------------------------- silver
    def refine_items(self) -> None:
        def prepare(batch: DataFrame) -> DataFrame:
            return items.clean(first_per_key(batch, items.KEYS, BRONZE_ARRIVAL, by_range=True))

        upsert_sink(
            self.bronze_stream(ORDER_ITEMS),
            self.silver(ORDER_ITEMS), self.checkpoint("silver_order_items"), prepare,
            name="silver_order_items", mode="insert_new",
        )

    def refine_returns_batch(self, batch: DataFrame, txn: str) -> None:
        """Silver returns for one batch of bronze rows.

        Raw (order_id, order_dt, return_ts) triples seen before are dropped:
        their state is a keyed table of the triples, whose change rows for
        ``txn`` name exactly the fresh triples, so a retried batch finds the
        same fresh lines.  The rest are parsed and reduced to the last arrival
        per (order_id, return_ts), then upserted.
        """
        first = first_per_key(batch, returns.RAW_KEYS, BRONZE_ARRIVAL).persist()
        try:
            self._refine_fresh_returns(first, txn)
        finally:
            first.unpersist()

    def _refine_fresh_returns(self, first: DataFrame, txn: str) -> None:
        done = self.seen_return_lines().commit(first.select(*returns.RAW_KEYS), txn=txn, mode="insert_new")
        if done.version is None:
            return
        fresh_keys = (
            self.seen_return_lines().changes_of(done.version)
            .where(F.col(CHANGE_TYPE) == INSERT)
            .select(*returns.RAW_KEYS)
        )
        cond = None
        for k in returns.RAW_KEYS:
            c = first[k].eqNullSafe(fresh_keys[k])
            cond = c if cond is None else cond & c
        fresh = first.join(fresh_keys, cond, "left_semi")
        self.silver(RETURN_LINES).commit(
            returns.latest_per_key(returns.clean(fresh)), txn=txn, mode="upsert"
        )

    def refine_returns(self) -> None:
        def each(batch: DataFrame, batch_id: int) -> None:
            self.refine_returns_batch(batch, f"silver_returns:{batch_id}")

        run_available(
            self.bronze_stream(RETURN_LINES).writeStream.foreachBatch(each),
            self.checkpoint("silver_returns"),
        )

    def refine_shipments(self) -> None:
        def prepare(batch: DataFrame) -> DataFrame:
            return shipments.latest_per_key(shipments.clean(batch))

        upsert_sink(
            self.bronze_stream(SHIPMENT_LINES),
            self.silver(SHIPMENT_LINES), self.checkpoint("silver_shipments"), prepare,
            name="silver_shipments", mode="upsert",
        )

    # ------------------------------------------------------------------ gold
    def _enrich(self, feed: Feed, keys, enrich, name: str) -> None:
        def prepare(batch: DataFrame) -> DataFrame:
            return enrich_changes(batch, keys, enrich)

        upsert_sink(
            self.silver(feed).change_stream(), self.gold(feed), self.checkpoint(name), prepare,
            name=name, mode="upsert",
        )

    def enrich_items(self) -> None:
        self._enrich(ORDER_ITEMS, items.KEYS, items.enrich, "gold_order_items")

    def enrich_returns(self) -> None:
        self._enrich(RETURN_LINES, returns.KEYS, returns.enrich, "gold_returns")

    def enrich_shipments(self) -> None:
        self._enrich(SHIPMENT_LINES, shipments.KEYS, shipments.enrich, "gold_shipments")

    # --------------------------------------------------------------- summary
    def refresh_summary(self, days: int | None = summary.REFRESH_DAYS) -> DataFrame:
        """Refresh the daily summary from gold; a rerun on unchanged gold is a no-op."""
        gold = self.gold(ORDER_ITEMS)
        if not gold.exists():
            return None
        txn = f"summary:gold@{max(gold.committed_versions())}"
        return summary.refresh_daily_summary(
            gold.read(), self.summary_table(), txn=txn, days=days, newest=lambda: gold.newest("transaction_date")
        )

    # --------------------------------------------------------------- chains
    def run_items(self, landing: str, file_glob: str = "*") -> None:
        self.ingest(ORDER_ITEMS, landing, file_glob)
        self.refine_items()
        self.enrich_items()

    def run_returns(self, landing: str, file_glob: str = "*") -> None:
        self.ingest(RETURN_LINES, landing, file_glob)
        self.refine_returns()
        self.enrich_returns()

    def run_shipments(self, landing: str, file_glob: str = "*") -> None:
        self.ingest(SHIPMENT_LINES, landing, file_glob, source_glob="*.csv")
        self.refine_shipments()
        self.enrich_shipments()

    def nightly(self, item_landing: str, return_landing: str, shipment_landing: str,
                item_glob: str = "*", return_glob: str = "*", shipment_glob: str = "*") -> DataFrame:
        """All three feeds bronze to silver to gold, then the summary refresh."""
        self.run_items(item_landing, item_glob)
        self.run_returns(return_landing, return_glob)
        self.run_shipments(shipment_landing, shipment_glob)
        return self.refresh_summary()
