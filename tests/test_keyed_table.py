"""Keyed upserts with change rows: semantics, replay, pruning and rebuild."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators.keyed_table import (
    KeyedTable,
    capture_changes,
    hash_buckets,
    id_ranges,
    rebuild_from_change_rows,
    scd1_upsert,
)
from tidemark.workspace import new_run_folder

SCHEMA = "k bigint, v string"


def table(spark, name, keys=("k",), part=None):
    return KeyedTable(spark, new_run_folder(spark, name), keys, part)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_upsert_and_change_rows(spark):
    t = table(spark, "kt_upsert")
    t.commit(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), txn="w0")
    t.commit(spark.createDataFrame([(2, "c"), (3, "d")], SCHEMA), txn="w1")
    assert rows(t.read(), "k", "v") == [(1, "a"), (2, "c"), (3, "d")]
    ch = t.changes().where(F.col("_commit_version") == 1)
    assert rows(ch, "k", "v", "_change_type") == sorted(
        [(2, "b", "update_preimage"), (2, "c", "update_postimage"), (3, "d", "insert")], key=str
    )
    assert t.committed_versions() == [0, 1]


def test_replayed_batch_writes_nothing_twice(spark):
    t = table(spark, "kt_replay")
    t.commit(spark.createDataFrame([(1, "a")], SCHEMA), txn="w0")
    src = spark.createDataFrame([(1, "b"), (2, "c")], SCHEMA)
    first = t.commit(src, txn="w1")
    again = t.commit(src, txn="w1")
    assert again.skipped and again.version == first.version
    assert rows(t.read(), "k", "v") == [(1, "b"), (2, "c")]
    assert t.changes().count() == 1 + 3


def test_insert_new_keeps_first_for_good(spark):
    t = table(spark, "kt_first")
    t.commit(spark.createDataFrame([(1, "10")], SCHEMA), txn="w0", mode="insert_new")
    t.commit(spark.createDataFrame([(1, "99"), (5, "50")], SCHEMA), txn="w1", mode="insert_new")
    assert rows(t.read(), "k", "v") == [(1, "10"), (5, "50")]
    assert rows(t.changes().where("_commit_version = 1"), "k", "_change_type") == [(5, "insert")]


def test_null_keys_match_when_null_safe(spark):
    t = table(spark, "kt_nulls", keys=("k", "c"))
    schema = "k bigint, c string, v string"
    t.commit(spark.createDataFrame([(1, None, "a")], schema), txn="w0")
    t.commit(spark.createDataFrame([(1, None, "b")], schema), txn="w1")
    assert rows(t.read(), "k", "v") == [(1, "b")]


def test_plain_equality_reinserts_null_keys(spark):
    target = spark.createDataFrame([(None, "a"), (2, "b")], SCHEMA)
    source = spark.createDataFrame([(None, "c"), (2, "d")], SCHEMA)
    assert rows(scd1_upsert(target, source, ["k"]), "k", "v") == sorted([(None, "a"), (None, "c"), (2, "d")], key=str)
    assert rows(scd1_upsert(target, source, ["k"], null_safe=True), "k", "v") == sorted(
        [(None, "c"), (2, "d")], key=str
    )


def test_capture_changes_frame(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    source = spark.createDataFrame([(2, "c"), (3, "d")], SCHEMA)
    got = rows(capture_changes(target, source, ["k"]), "k", "v", "_change_type")
    assert got == sorted([(2, "b", "update_preimage"), (2, "c", "update_postimage"), (3, "d", "insert")], key=str)


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_upsert_rewrites_only_touched_partitions(spark):
    t = table(spark, "kt_pruned", part=id_ranges("k", 10))
    t.commit(spark.range(0, 50).select(F.col("id").alias("k"), F.lit("x").alias("v")), txn="w0")
    data = t.data_path.replace("file:", "")
    before = _files(data)
    t.commit(spark.createDataFrame([(12, "y"), (13, "y"), (55, "z")], SCHEMA), txn="w1")
    after = _files(data)
    untouched = [p for p in before if "_part=1/" not in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    assert t.read().count() == 51
    assert rows(t.read().where("v != 'x'"), "k", "v") == [(12, "y"), (13, "y"), (55, "z")]


def test_rebuild_from_change_rows(spark):
    t = table(spark, "kt_rebuild", part=hash_buckets(["k"], 4))
    t.commit(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), txn="w0")
    t.commit(spark.createDataFrame([(2, "c"), (3, "d")], SCHEMA), txn="w1")
    expected = rows(t.read(), "k", "v")
    assert rows(rebuild_from_change_rows(t.changes(), ["k"]), "k", "v") == expected
    assert rows(t.rebuild(), "k", "v") == expected


def test_interrupted_commit_is_finished_by_the_next(spark):
    t = table(spark, "kt_resume")
    t.commit(spark.createDataFrame([(1, "a")], SCHEMA), txn="w0")
    src = spark.createDataFrame([(1, "b")], SCHEMA)
    # stage the change rows of the next commit, as a run that stopped before rewriting would
    t._stage(t._with_part(src), 1, "upsert", first=False, at=None)
    t._append_log(1, "w1", "staged")
    assert rows(t.read(), "k", "v") == [(1, "a")]
    t.commit(src, txn="w1")
    assert rows(t.read(), "k", "v") == [(1, "b")]
    assert t.changes().count() == 3


def test_run_folders_live_below_the_checkpoint_dir(spark):
    root = new_run_folder(spark, "probe")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root.startswith(configured.rstrip("/"))


def test_partition_lost_in_a_stopped_rewrite_comes_back(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], partition_by=id_ranges("id", 10))
    table.commit(spark.range(30).selectExpr("id", "'old' v"), "a")
    batch = table._with_part(spark.createDataFrame([(3, "new")], "id long, v string"))
    table._stage(batch, 1, "upsert", False, None)
    table._append_log(1, "b", "staged")
    (tmp_path / "t/data/_part=0").rename(tmp_path / "removed")  # as a stop in the middle of the rewrite leaves it
    table.commit(spark.createDataFrame([(25, "later")], "id long, v string"), "c")
    rows = {r.id: r.v for r in table.read().collect()}
    assert len(rows) == 30 and rows[3] == "new" and rows[25] == "later" and rows[4] == "old"


def test_empty_first_batch_creates_the_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], partition_by=id_ranges("id", 10))
    assert table.commit(spark.range(0), "a").version == 0
    assert table.read().count() == 0
    assert table.commit(spark.range(3), "b").version == 1
    assert table.read().count() == 3


@pytest.mark.parametrize("mode", ["upsert", "insert_new"])
def test_batches_are_evaluated_once(spark, mode):
    made = spark.sparkContext.accumulator(0)
    count = F.udf(lambda v: made.add(1) or v, "string")
    t = table(spark, f"kt_once_{mode}", part=hash_buckets(["k"], 4))
    for first in (0, 50):
        before = made.value
        t.commit(spark.range(first, first + 100).select(F.col("id").alias("k"), count(F.lit("x")).alias("v")), txn=f"w{first}", mode=mode)
        assert made.value - before == 100
    assert t.read().count() == 150


def test_partitions_are_pruned_by_the_rows_of_a_batch(spark):
    t = table(spark, "kt_plan", part=id_ranges("k", 10))
    t.commit(spark.range(0, 50).select(F.col("id").alias("k"), F.lit("x").alias("v")), txn="w0")
    plan = t._pruned(t._with_part(spark.createDataFrame([(12, "y")], SCHEMA)))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*dynamicpruning", plan)


def test_newest_value_follows_commits(spark):
    t = table(spark, "kt_newest")
    for i, (batch, newest) in enumerate([
        ([(1, "a"), (2, "c")], "c"), ([(3, "b")], "c"), ([(4, None), (5, "d")], "d"), ([(5, "a")], "c"), ([(2, None)], "b"),
    ]):
        t.commit(spark.createDataFrame(batch, SCHEMA), txn=f"w{i}")
        assert t.newest("v") == newest == t.newest("v")


def test_deleted_keys_leave_the_table_and_its_rebuilt_form(spark):
    t = KeyedTable(spark, new_run_folder(spark, "deletes"), ["k"], id_ranges("k", 10))
    t.commit(spark.createDataFrame([(1, "a"), (2, "b"), (15, "c"), (None, "d")], "k long, v string"), txn="0")
    batch = "k long, v string, _deleted boolean"
    # 15 is alone in its partition, and 99 was never there
    t.commit(spark.createDataFrame([(1, None, True), (2, "B", False), (15, None, True), (99, None, True)], batch), txn="1")
    assert {tuple(r) for r in t.read().select("k", "v").collect()} == {(2, "B"), (None, "d")}
    assert {(r.k, r.v) for r in t.changes_of(1).where("_change_type = 'delete'").collect()} == {(1, "a"), (15, "c")}
    assert {tuple(r) for r in t.rebuild().select("k", "v").collect()} == {(2, "B"), (None, "d")}
    t.commit(spark.createDataFrame([(15, "again", False), (None, None, True)], batch), txn="2")
    assert {tuple(r) for r in t.read().select("k", "v").collect()} == {(2, "B"), (15, "again")}
