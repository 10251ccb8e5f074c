"""A keyed Parquet table that records row-level change rows for every commit.

Layout below one root folder:

* ``data/``   current rows, partitioned by ``_part``, a value that never changes
  for a key (a hash bucket or a range of an ever-growing id).
* ``_changes/_commit_version=N/``   the change rows of commit N: the table's
  columns plus ``_change_type`` ('insert', 'update_preimage',
  'update_postimage', 'delete') and ``_commit_timestamp``.
* ``_log/``   one small JSON record per commit step: (version, txn, state).
* ``_newest/``   the largest value of a column at some versions, where asked for.

A commit first computes and stores its change rows (state 'staged'), then
adds its new rows to ``data``, or rewrites the partitions those rows touch if it
replaces or removes any (state 'committed').
Both steps are idempotent, so a retried micro-batch (same ``txn``) writes no
second set of change rows, and a commit interrupted between the steps is
finished by the next commit.  If a rewrite is lost half way, ``rebuild``
recreates the current rows from the change rows alone.

One writer per table is assumed; stages that share a table run in sequence.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.dedup import last_per_key, null_safe_condition, plain_condition

PART = "_part"
CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TS = "_commit_timestamp"
INSERT, PRE, POST, DELETE = "insert", "update_preimage", "update_postimage", "delete"
DELETED = "_deleted"  # optional column of a batch: whether the key goes
_LEAST_PART = -(1 << 63)
CODEC = "zstd"  # each row is stored twice, as a current row and as a change row, and change rows are kept for good

OPEN_FILES = 16  # per writing task
FILES_SPLIT = 8  # files written for each stored file or partition, at most, before rows are moved to make them fewer
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("txn", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("at", T.TimestampType()),
    ]
)


def hash_buckets(keys: Sequence[str], buckets: int) -> Callable[[DataFrame], Column]:
    """Partition by a hash bucket of the key: stable, evenly spread."""

    def part(df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(*[df[k] for k in keys]), F.lit(buckets))

    return part


def id_ranges(column: str, width: int) -> Callable[[DataFrame], Column]:
    """Partition by a range of an id that grows with time.

    New keys then fall into a few new partitions and late corrections touch
    only their old range, so an upsert rewrites little of the table.
    """

    def part(df: DataFrame) -> Column:
        return F.floor(df[column] / F.lit(width))

    return part


@dataclass
class CommitResult:
    version: int | None
    skipped: bool


class KeyedTable:
    """Current rows by key plus a change-row history, on plain Parquet."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        partition_by: Callable[[DataFrame], Column] | None = None,
        null_safe: bool = True,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.partition_by = partition_by
        self.null_safe = null_safe
        self._persisted: list[DataFrame] = []  # while a commit needs them

    # ------------------------------------------------------------------ paths
    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/_changes"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    # ------------------------------------------------------------------- log
    def _log(self) -> list:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self.log_path).collect()
        except AnalysisException:
            return []

    def _append_log(self, version: int, txn: str, state: str) -> None:
        rec = self.spark.range(0, 1, 1, 1).select(
            F.lit(version).cast("bigint").alias("version"),
            F.lit(txn).alias("txn"),
            F.lit(state).alias("state"),
            F.current_timestamp().alias("at"),
        )
        rec.write.mode("append").json(self.log_path)

    def history(self) -> list[tuple[int, str, str]]:
        """Commit steps recorded so far, oldest first."""
        return sorted((r.version, r.txn, r.state) for r in self._log())

    def committed_versions(self) -> list[int]:
        return sorted({r.version for r in self._log() if r.state == "committed"})

    def exists(self) -> bool:
        return bool(self.committed_versions())

    # ------------------------------------------------------------------ reads
    def read(self) -> DataFrame:
        """Current rows (without the internal partition column)."""
        return self._read_with_part().drop(PART)

    def _read_with_part(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.data_path)
        except AnalysisException:  # a table without rows has no files to take the schema from
            if not (versions := self.committed_versions()):
                raise
            empty = self._changes_of_version(versions[0]).drop(CHANGE_TYPE, COMMIT_TS)
            return empty.where(F.lit(False))

    def changes(self, starting_version: int | None = None) -> DataFrame:
        """Batch read of the change rows of committed versions."""
        committed = self.committed_versions()
        df = self.spark.read.parquet(self.changes_path).withColumn(
            COMMIT_VERSION, F.col(COMMIT_VERSION).cast("bigint")
        )
        df = df.where(F.col(COMMIT_VERSION).isin(committed))
        if starting_version is not None:
            df = df.where(F.col(COMMIT_VERSION) >= starting_version)
        return df.drop(PART)

    def changes_of(self, version: int) -> DataFrame:
        """Change rows of one commit version."""
        return (
            self.spark.read.parquet(f"{self.changes_path}/{COMMIT_VERSION}={version}")
            .withColumn(COMMIT_VERSION, F.lit(version).cast("bigint"))
            .drop(PART)
        )

    def change_schema(self) -> T.StructType:
        return self.spark.read.parquet(self.changes_path).withColumn(
            COMMIT_VERSION, F.col(COMMIT_VERSION).cast("bigint")
        ).schema

    def change_stream(self) -> DataFrame:
        """Streaming read of change rows; each new commit folder is read once."""
        return (
            self.spark.readStream.schema(self.change_schema())
            .parquet(self.changes_path)
            .drop(PART)
        )

    def newest(self, column: str):
        """The largest value of ``column`` in the current rows.

        It is stored for each version that was asked for, so only change rows of
        later commits are read, unless one of them replaced the largest value.
        """
        path, versions = f"{self.root}/_newest/{column}", self.committed_versions()
        try:
            known = self.spark.read.parquet(path).orderBy(F.desc("version")).first()
        except AnalysisException:
            known = None
        if known is not None and known.version == versions[-1]:
            return known.value
        value = replaced = None
        if known is not None:
            value, replaced = self.changes(known.version + 1).agg(
                F.max(F.when(~F.col(CHANGE_TYPE).isin(PRE, DELETE), F.col(column))), F.max(F.when(F.col(CHANGE_TYPE).isin(PRE, DELETE), F.col(column)))
            ).first()
            value = max((v for v in (value, known.value) if v is not None), default=None)
        if known is None or (replaced is not None and replaced == known.value):
            value = self.read().agg(F.max(column)).first()[0]
        record = self.spark.range(0, 1, 1, 1).select(
            F.lit(versions[-1]).cast("bigint").alias("version"), F.lit(value).cast(self.read().schema[column].dataType).alias("value")
        )
        record.write.mode("append").parquet(path)
        return value

    # --------------------------------------------------------------- commits
    def _cond(self, left: DataFrame, right: DataFrame) -> Column:
        if self.null_safe:
            return null_safe_condition(left, right, self.keys)
        return plain_condition(left, right, self.keys)

    def _with_part(self, df: DataFrame) -> DataFrame:
        if self.partition_by is None:
            return df.withColumn(PART, F.lit(0).cast("bigint"))
        return df.withColumn(PART, F.coalesce(self.partition_by(df).cast("bigint"), F.lit(-1)))

    def _changes_of_version(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.changes_path}/{COMMIT_VERSION}={version}")

    def _pruned(self, rows: DataFrame) -> DataFrame:
        """Current rows of the partitions that ``rows`` touch; Spark reads no others.

        The partitions' numbers are broadcast for that: 8 bytes for each one, and
        no more than the table has.  The comparison, always true, is what makes
        Spark prune the files by them.
        """
        parts = rows.where(F.col(PART) >= _LEAST_PART).select(PART).distinct()
        return self._read_with_part().join(F.broadcast(parts), PART, "left_semi")

    def commit(
        self,
        source: DataFrame,
        txn: str,
        mode: str = "upsert",
        at: _dt.datetime | None = None,
    ) -> CommitResult:
        """Apply one batch, already reduced to one row per key.

        ``mode='upsert'``: matched keys take every source value (pre- and
        post-image rows), new keys are inserted.  ``mode='insert_new'``: only
        keys the table does not hold are written (first arrival wins for good).
        Where the batch has a column ``_deleted``, keys with true there are removed.
        An empty first batch creates the table; a later one commits nothing.
        """
        log = self._log()
        done = [r.version for r in log if r.txn == txn and r.state == "committed"]
        if done:
            return CommitResult(done[0], True)
        committed = {r.version for r in log if r.state == "committed"}
        staged = {r.version: r.txn for r in log if r.state == "staged" and r.version not in committed}
        for version in sorted(staged):
            self._apply(version, first=not committed, stopped=True)
            self._append_log(version, staged[version], "committed")
            committed.add(version)
            if staged[version] == txn:
                return CommitResult(version, False)
        version = max([r.version for r in log], default=-1) + 1
        first = not committed
        batch = self._with_part(source)
        if not first:
            batch = batch.persist()  # it is read for its partitions and for its rows, and made once
        try:
            if not first and batch.isEmpty():
                return CommitResult(None, True)
            self._stage(batch, version, mode, first, at)
        finally:
            for rows in (batch, *self._persisted):
                rows.unpersist()
            self._persisted.clear()
        self._append_log(version, txn, "staged")
        self._apply(version, first=first)
        self._append_log(version, txn, "committed")
        return CommitResult(version, False)

    def _stage(self, src: DataFrame, version: int, mode: str, first: bool, at) -> None:
        """Compute the change rows of a batch against the touched partitions and store them."""
        at = at or _dt.datetime.now(_dt.timezone.utc)
        batch, gone = src, None
        if DELETED in src.columns:
            gone, src = src.where(DELETED), src.where(~F.col(DELETED)).drop(DELETED)
        cols = src.columns
        if first:
            changes = src.withColumn(CHANGE_TYPE, F.lit(INSERT))
        else:
            target = self._pruned(batch).select(*cols)
            if mode == "insert_new":
                held = self._held(target, src)
                new = src if held.isEmpty() else src.join(held, self._cond(src, held), "left_anti")
                changes = new.withColumn(CHANGE_TYPE, F.lit(INSERT))
            elif mode == "upsert":
                changes = self._upsert_changes(target, src)
            else:
                raise ValueError(f"unknown commit mode {mode!r}")
            if gone is not None:
                removed = target.join(gone, self._cond(target, gone), "left_semi")
                changes = changes.unionByName(removed.withColumn(CHANGE_TYPE, F.lit(DELETE)))
        changes = changes.withColumn(COMMIT_TS, F.lit(at).cast("timestamp"))
        changes.write.mode("overwrite").option("compression", CODEC).parquet(f"{self.changes_path}/{COMMIT_VERSION}={version}")

    def _held(self, target: DataFrame, src: DataFrame) -> DataFrame:
        """The keys of the batch that the table has; only keys move to find them."""
        held, new = target.select(*self.keys), src.select(*self.keys)
        common = held.join(new, self._cond(held, new), "left_semi").persist()
        self._persisted.append(common)
        return common

    def _upsert_changes(self, target: DataFrame, src: DataFrame) -> DataFrame:
        """Change rows of an upsert; only the keys of the table move, and the rows that the batch replaces."""
        replaced = self._held(target, src)
        if replaced.isEmpty():
            return src.withColumn(CHANGE_TYPE, F.lit(INSERT))
        return capture_changes(target.join(replaced, self._cond(target, replaced), "left_semi"), src, self.keys, self.null_safe)

    def _apply(self, version: int, first: bool, stopped: bool = False) -> None:
        """Add the new rows of a staged version, or rewrite the partitions in which it replaces rows."""
        changes = self._changes_of_version(version)
        post = changes.where(F.col(CHANGE_TYPE).isin(INSERT, POST)).drop(CHANGE_TYPE, COMMIT_TS)
        if first:
            self._store(in_partitions(post), "overwrite")
            return
        if changes.isEmpty():
            return
        if not stopped and changes.where(F.col(CHANGE_TYPE) != INSERT).isEmpty():
            self._store(in_partitions(post), "append")
            return
        deleted = changes.where(F.col(CHANGE_TYPE) == DELETE)
        deletes = not deleted.isEmpty()
        if stopped and deletes:
            self._rewrite(version)
            return
        if stopped:
            # the rewrite may have removed a partition before it put the new one in place,
            # so its rows come from the stored change rows, not from the table
            stored = self.spark.read.parquet(self.changes_path).where(F.col(COMMIT_VERSION) <= version)
            new = _by_partition(rebuild_from_change_rows(stored.join(changes.select(PART).distinct(), PART, "left_semi"), self.keys))
        else:
            new = self._replaced(self._pruned(changes), changes)
        self._store(new, "overwrite", partitionOverwriteMode="dynamic")
        if deletes:
            left = self._pruned(deleted)
            if not left.join(deleted, self._cond(left, deleted), "left_semi").isEmpty():
                self._rewrite(version)  # a partition lost all its rows, and a write without rows leaves it in place

    def _replaced(self, current: DataFrame, changes: DataFrame) -> DataFrame:
        """``current`` with the change rows of one commit in place of the rows they replace or delete.

        Rows move once, to their partition and key, where both versions of a key
        meet and from where each partition is written.
        """
        newer = changes.where(F.col(CHANGE_TYPE) != PRE).select(*current.columns, CHANGE_TYPE)
        rows = current.withColumn(CHANGE_TYPE, F.lit(None).cast("string")).unionByName(newer)
        versions = Window.partitionBy(PART, *self.keys).orderBy(F.col(CHANGE_TYPE).isNull())
        stays = F.col("_rank") == 1
        if not self.null_safe:
            stays = stays | reduce(or_, [F.col(k).isNull() for k in self.keys])
        rows = rows.repartitionByRange(PART, *self.keys).withColumn("_rank", F.rank().over(versions))
        return rows.where(stays & ~F.col(CHANGE_TYPE).eqNullSafe(DELETE)).select(*current.columns)

    def _store(self, rows: DataFrame, mode: str, **options: str) -> None:
        """Write ``rows`` to ``data``, each task with a file open for every partition it has rows of.

        Spark would otherwise sort all rows of a task by partition first, in memory
        and, if they are many, on disk.  It still does so beyond ``OPEN_FILES``.
        """
        conf = rows.sparkSession.conf
        before = conf.get(_OPEN_FILES_SETTING)
        conf.set(_OPEN_FILES_SETTING, str(OPEN_FILES))
        try:
            rows.write.mode(mode).options(compression=CODEC, **options).partitionBy(PART).parquet(self.data_path)
        finally:
            conf.set(_OPEN_FILES_SETTING, before)

    def _rewrite(self, version: int) -> None:
        """Replace ``data`` by the rows that the change rows up to ``version`` leave."""
        stored = self.spark.read.parquet(self.changes_path).where(F.col(COMMIT_VERSION) <= version)
        rows = rebuild_from_change_rows(stored, self.keys)
        self._store(_by_partition(rows), "overwrite")

    # -------------------------------------------------------------- recovery
    def rebuild(self) -> DataFrame:
        """Recreate the current rows from stored change rows and replace ``data``.

        Keeps insert and post-image rows, and per key the one of the newest
        commit.  Reads only the change rows, never the table or the feed.
        """
        rebuilt = rebuild_from_change_rows(self.changes(), self.keys)
        with_part = self._with_part(rebuilt)
        self._store(_by_partition(with_part), "overwrite")
        return self.read()


def _by_partition(df: DataFrame) -> DataFrame:
    """Group rows by table partition before a write, splitting oversized ones.

    The rebalance hint lets adaptive execution cut a large partition across
    several tasks and merge small ones, so files stay reasonably sized and a
    big partition is not written by a single task.
    """
    return df.hint("rebalance", PART)


def in_partitions(rows: DataFrame) -> DataFrame:
    """``rows`` of stored files, grouped by table partition only if the files mix partitions.

    Files that each hold a range of the partitions, or a few such ranges, have few
    pairs of file and partition, so their rows are written where they are.
    """
    held = rows.select(F.col("_metadata.file_path").alias("file"), PART).distinct()
    pairs, files, parts = held.agg(F.count("*"), F.count_distinct("file"), F.count_distinct(PART)).first()
    few = max(files + parts, min(FILES_SPLIT * (files + parts), files * parts // 2))
    return rows if pairs <= few else _by_partition(rows)


def current_images(changes: DataFrame) -> DataFrame:
    """Insert and post-image change rows; pre-images and deletes are ignored."""
    return changes.where(F.col(CHANGE_TYPE).isin(INSERT, POST))


def newest_change_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key the change row of the highest commit version."""
    return last_per_key(changes, keys, [COMMIT_VERSION])


def drop_change_columns(df: DataFrame) -> DataFrame:
    return df.drop(CHANGE_TYPE, COMMIT_VERSION, COMMIT_TS)


def rebuild_from_change_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current rows from change rows alone: the newest image per key, unless it was deleted since."""
    newest = newest_change_per_key(changes.where(F.col(CHANGE_TYPE) != PRE), keys)
    return drop_change_columns(current_images(newest))


def scd1_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Keyed overwrite in place as a DataFrame: source rows replace matched keys.

    Other target rows are kept.  With ``null_safe=False`` (SQL '=') a NULL key
    never matches, so such source rows are added again on every merge.
    """
    cond = (null_safe_condition if null_safe else plain_condition)(target, source, keys)
    return target.join(source, cond, "left_anti").unionByName(source.select(*target.columns))


def capture_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Change rows an upsert of ``source`` into ``target`` produces (no versions)."""
    cols = target.columns
    src = source.select(*cols)
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in cols]).withColumn("__t_present", F.lit(True))
    cond = None
    for k in keys:
        c = src[k].eqNullSafe(t[f"__t_{k}"]) if null_safe else src[k] == t[f"__t_{k}"]
        cond = c if cond is None else cond & c
    j = src.join(t, cond, "left")
    pre = F.struct(*[F.col(f"__t_{c}").alias(c) for c in cols], F.lit(PRE).alias(CHANGE_TYPE))
    post = F.struct(*[F.col(c) for c in cols], F.lit(POST).alias(CHANGE_TYPE))
    ins = F.struct(*[F.col(c) for c in cols], F.lit(INSERT).alias(CHANGE_TYPE))
    images = F.when(F.col("__t_present"), F.array(pre, post)).otherwise(F.array(ins))
    return j.select(F.explode(images).alias("__c")).select("__c.*")
