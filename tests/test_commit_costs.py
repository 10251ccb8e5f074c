from pyspark.sql import functions as F

from tidemark.operators.dedup import first_per_key
from tidemark.operators.keyed_table import CHANGE_TYPE, COMMIT_VERSION, DELETED, INSERT, POST, PRE, KeyedTable, id_ranges, in_partitions
from tidemark.plans.pipeline import enrich_changes
from tidemark.workspace import new_run_folder


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "k int, v string")


def test_new_keys_leave_stored_files_in_place(spark):
    table = KeyedTable(spark, new_run_folder(spark, "commit_costs"), ["k"])
    table.commit(_rows(spark, (1, "a"), (None, "b")), "one")
    files = set(table.read().inputFiles())
    table.commit(_rows(spark, (2, "c")), "two")
    assert files < set(table.read().inputFiles())
    table.commit(_rows(spark, (None, "d"), (3, "e")), "three")
    assert {tuple(r) for r in table.read().collect()} == {(1, "a"), (2, "c"), (None, "d"), (3, "e")}
    types = {(r.k, r.v, r[CHANGE_TYPE]) for r in table.changes_of(2).collect()}
    assert types == {(None, "b", PRE), (None, "d", POST), (3, "e", INSERT)}


def test_changes_of_one_commit_are_not_sorted_by_key(spark):
    changes = spark.createDataFrame(
        [(1, "old", PRE, 4), (1, "new", POST, 4), (2, "x", INSERT, 4)], f"k int, v string, {CHANGE_TYPE} string, {COMMIT_VERSION} long"
    )
    enrich = lambda rows, keep: rows.select("k", "v", *keep)
    one = enrich_changes(changes, ["k"], enrich)
    assert "Window" not in one._jdf.queryExecution().sparkPlan().toString()
    later = spark.createDataFrame([(2, "y", POST, 5)], changes.schema)
    both = enrich_changes(changes.union(later), ["k"], enrich)
    assert {(r.k, r.v) for r in one.collect()} == {(1, "new"), (2, "x")}
    assert {(r.k, r.v) for r in both.collect()} == {(1, "new"), (2, "y")}


def test_files_of_neighbouring_keys_are_partitioned_without_a_shuffle(spark):
    lines = spark.range(20_000).selectExpr("(id * 7919) % 10000 as k", "id as at", "(id * 7919) % 10000 div 2500 as _part")
    rebalanced = {}
    for name, rows in (("ranges", first_per_key(lines, ["k"], ["at"], by_range=True)), ("mixed", lines.repartition(8))):
        path = new_run_folder(spark, name)
        rows.write.parquet(path)
        plan = in_partitions(spark.read.parquet(path))._jdf.queryExecution().optimizedPlan().toString()
        rebalanced[name] = "RebalancePartitions" in plan
    assert rebalanced == {"ranges": False, "mixed": True}


def test_first_arrivals_stay_over_two_commits(spark):
    lines = spark.range(2_000).selectExpr("nullif((id * 7919) % 1000, 5) as k", "id as at")
    first = first_per_key(lines, ["k"], ["at"], by_range=True)
    table = KeyedTable(spark, new_run_folder(spark, "first_arrivals"), ["k"], id_ranges("k", 250))
    table.commit(first.where("k < 600"), "one", mode="insert_new")
    table.commit(first.withColumn("at", F.col("at") + F.when(F.col("k") < 600, 5000).otherwise(0)), "two", mode="insert_new")
    expected = {(None if k == 5 else k, n) for n in range(1000) for k in [n * 7919 % 1000]}
    assert {tuple(r) for r in table.read().collect()} == expected
    assert table.changes().count() == 1000


def test_rows_of_a_rewritten_partition_move_once(spark, monkeypatch):
    plans = []
    replaced = KeyedTable._replaced

    def watched(table, current, changes):
        rows = replaced(table, current, changes)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(KeyedTable, "_replaced", watched)
    table = KeyedTable(spark, new_run_folder(spark, "rewrite"), ["k"], id_ranges("k", 10))
    table.commit(spark.range(40).selectExpr("nullif(id, 5) as k", "'old' as v"), "one")
    batch = spark.createDataFrame([(None, "new", False), (7, "new", False), (8, "", True), (50, "new", False)], f"k long, v string, {DELETED} boolean")
    table.commit(batch, "two")
    expected = {(k, "old") for k in range(40) if k not in (5, 7, 8)} | {(None, "new"), (7, "new"), (50, "new")}
    rows = [tuple(r) for r in table.read().collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    assert len(plans) == 1 and plans[0].count("Exchange rangepartitioning") == 1
    assert "SortMergeJoin" not in plans[0] and "Exchange hashpartitioning(k" not in plans[0]


def test_files_of_several_ranges_are_partitioned_without_a_shuffle(spark):
    path = new_run_folder(spark, "several_ranges")
    # each of 8 files has rows of 4 of 16 partitions
    rows = spark.range(0, 800, 1, 8).selectExpr("id as k", "(id div 100 + 4 * (id % 4)) % 16 as _part")
    rows.write.parquet(path)
    stored = spark.read.parquet(path)
    assert len(stored.inputFiles()) == 8
    assert "RebalancePartitions" not in in_partitions(stored)._jdf.queryExecution().optimizedPlan().toString()
