"""The streaming stages: equal to the batch views, replay-safe and wave-independent."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.functions.measures import local_time
from tidemark.plans import items, returns, sales, shipments, summary
from tidemark.plans.backfill import BACKFILL_COLUMNS, backfill_returns, backfill_shipments, finished_months
from tidemark.plans.incremental import bronze_file_counts
from tidemark.plans.pipeline import Lakehouse
from tidemark.streaming.totals import daily_sales_totals
from tidemark.sources.feeds import ITEMS, ORDER_ITEMS, RETURN_LINES, RETURNS, SHIPMENT_LINES, SHIPMENTS, read_table
from tidemark.workspace import new_run_folder

CLOCKS = ("ingested_at", "processed_time", "silver_processed_at")
CUTOFF = dt.datetime(2025, 12, 1)


def same_rows(a, b):
    cols = [c for c in a.columns if c not in CLOCKS]
    a, b = a.select(cols), b.select(cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(spark, src, table, folder, after=None, before=None):
    """Copy the feed lines landed in [after, before) into a landing folder."""
    df = read_table(spark, src, table)
    if after:
        df = df.where(F.col("landed_at") >= local_time(after))
    if before:
        df = df.where(F.col("landed_at") < local_time(before))
    df.write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def one_run(spark, odd):
    lh = Lakehouse(spark, new_run_folder(spark, "test_one_run"))
    lh.nightly(odd, odd, odd, f"{ITEMS}.parquet", f"{RETURNS}.parquet", f"{SHIPMENTS}.parquet")
    return lh


@pytest.fixture(scope="module")
def two_waves(spark, odd):
    lh = Lakehouse(spark, new_run_folder(spark, "test_two_waves"), range_width=50)
    for after, before in ((None, CUTOFF), (CUTOFF, None)):
        folders = {}
        for table in (ITEMS, RETURNS, SHIPMENTS):
            folders[table] = f"{lh.root}/landing/{table}"
            land(spark, odd, table, folders[table], after, before)
        lh.nightly(folders[ITEMS], folders[RETURNS], folders[SHIPMENTS], "*.parquet", "*.parquet", "*.parquet")
    return lh


def test_bronze_keeps_every_landed_line(spark, odd, one_run):
    for feed, table in ((ORDER_ITEMS, ITEMS), (RETURN_LINES, RETURNS), (SHIPMENT_LINES, SHIPMENTS)):
        assert one_run.bronze(feed).count() == read_table(spark, odd, table).count()


def test_rescued_values(spark, odd, one_run):
    b = one_run.bronze(ORDER_ITEMS).where(F.col("_rescued_data").isNotNull())
    feed = read_table(spark, odd, ITEMS)
    for r in b.limit(50).collect():
        payload = json.loads(r["_rescued_data"])
        assert set(payload) <= {"tax_amount", "gift_wrap"} and payload
        if "tax_amount" in payload:
            assert r["tax_amount"] is None
    expected = feed.where(F.col("gift_wrap").isNotNull() | (F.col("tax_amount").isNotNull() & ~F.trim("tax_amount").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")))
    assert b.count() == expected.count()


def test_stages_equal_batch_views(spark, odd, one_run):
    same_rows(one_run.silver(ORDER_ITEMS).read(), items.silver_items(spark, odd))
    same_rows(one_run.gold(ORDER_ITEMS).read(), items.gold_items(spark, odd))
    same_rows(one_run.silver(RETURN_LINES).read(), returns.silver_returns(spark, odd))
    same_rows(one_run.gold(RETURN_LINES).read(), returns.gold_returns(spark, odd))
    same_rows(one_run.silver(SHIPMENT_LINES).read(), shipments.silver_shipments(spark, odd))
    same_rows(one_run.gold(SHIPMENT_LINES).read(), shipments.gold_shipments(spark, odd))
    same_rows(summary.as_report(one_run.summary_table().read()), sales.daily_sales_summary(spark, odd))


def test_two_waves_equal_one_run(spark, odd, one_run, two_waves):
    for feed in (ORDER_ITEMS, RETURN_LINES, SHIPMENT_LINES):
        same_rows(two_waves.bronze(feed).drop("ingested_at"), one_run.bronze(feed).drop("ingested_at"))
        same_rows(two_waves.silver(feed).read(), one_run.silver(feed).read())
        same_rows(two_waves.gold(feed).read(), one_run.gold(feed).read())


def test_second_wave_reaches_gold(two_waves):
    late = two_waves.gold(ORDER_ITEMS).changes().where(F.col("_commit_version") > 0)
    assert late.count() > 0


def test_rerun_without_new_files_changes_nothing(spark, odd, one_run):
    before = {f.name: one_run.silver(f).committed_versions() for f in (ORDER_ITEMS, RETURN_LINES, SHIPMENT_LINES)}
    rows = one_run.bronze(ORDER_ITEMS).count()
    summary_versions = one_run.summary_table().committed_versions()
    one_run.nightly(odd, odd, odd, f"{ITEMS}.parquet", f"{RETURNS}.parquet", f"{SHIPMENTS}.parquet")
    assert one_run.bronze(ORDER_ITEMS).count() == rows
    after = {f.name: one_run.silver(f).committed_versions() for f in (ORDER_ITEMS, RETURN_LINES, SHIPMENT_LINES)}
    assert after == before
    assert one_run.summary_table().committed_versions() == summary_versions


def test_declared_schema_is_pinned_beside_the_checkpoint(spark, one_run):
    text = spark.read.text(f"{one_run.checkpoint('bronze_order_items')}/_schema").first()[0]
    assert json.loads(text)["fields"][0]["name"] == "dt"


def test_backfill_resumes_and_equals_a_full_load(spark, odd):
    lh = Lakehouse(spark, new_run_folder(spark, "test_backfill"))
    backfill_returns(spark, odd, lh, stop_after=2)
    assert len(finished_months(lh)) <= 2
    backfill_returns(spark, odd, lh)
    versions = lh.gold(RETURN_LINES).committed_versions()
    backfill_returns(spark, odd, lh)
    assert lh.gold(RETURN_LINES).committed_versions() == versions
    got = lh.gold(RETURN_LINES).read().select(*BACKFILL_COLUMNS)
    same_rows(got, returns.gold_returns(spark, odd).select(*BACKFILL_COLUMNS))


def test_shipment_backfill_resumes_and_equals_a_full_load(spark, odd):
    lh = Lakehouse(spark, new_run_folder(spark, "test_backfill"))
    backfill_shipments(spark, odd, lh, stop_after=1)
    assert len(finished_months(lh, SHIPMENT_LINES)) == 1
    backfill_shipments(spark, odd, lh)
    same_rows(lh.gold(SHIPMENT_LINES).read().select(*shipments.GOLD_COLUMNS), shipments.gold_shipments(spark, odd))


def test_streaming_totals_survive_restarts_and_waves(spark, odd):
    lh = Lakehouse(spark, new_run_folder(spark, "test_stream_totals"))
    table = summary.summary_table(spark, f"{lh.root}/gold/stream_totals")
    landing = f"{lh.root}/landing/{ITEMS}"
    for after, before in ((None, CUTOFF), (CUTOFF, None), (None, None)):
        if (after, before) != (None, None):
            land(spark, odd, ITEMS, landing, after, before)
        lh.ingest(ORDER_ITEMS, landing, "*.parquet")
        lh.refine_items()
        daily_sales_totals(lh.silver(ORDER_ITEMS).change_stream(), table, lh.checkpoint("stream_totals"), "stream_totals")
    same_rows(summary.as_report(table.read()), sales.daily_sales_summary(spark, odd))


def test_bronze_equals_typed_landed_lines(spark, odd, one_run):
    for feed, table, to_bronze in (
        (ORDER_ITEMS, ITEMS, items.to_bronze), (RETURN_LINES, RETURNS, returns.to_bronze),
        (SHIPMENT_LINES, SHIPMENTS, shipments.to_bronze),
    ):
        same_rows(one_run.bronze(feed), to_bronze(read_table(spark, odd, table)))


def test_processed_file_counts(spark, odd, one_run):
    got = {r.feed: (r.files, r.rows) for r in bronze_file_counts(one_run).collect()}
    for feed, table in (("order_items", ITEMS), ("returns", RETURNS), ("shipments", SHIPMENTS)):
        df = read_table(spark, odd, table)
        assert got[feed] == (df.select("source_file").distinct().count(), df.count())
