"""Month-by-month backfill of return and shipment history into their gold tables.

The landed feed is read one calendar month of ``landed_at`` at a time, oldest
first (the month filter reaches the Parquet scan).  Each month runs the feed's
silver and gold rules as one batch and upserts into the tables the
previous month left.  Every month is a transaction named after the month, so
a stopped backfill resumes at the first unfinished month and a finished month
reloaded changes nothing; the result equals a single full load.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.measures import local_time
from tidemark.plans import returns, shipments
from tidemark.plans.pipeline import Lakehouse, enrich_changes, glob_regex
from tidemark.sources.feeds import RETURN_LINES, RETURNS, SHIPMENT_LINES, SHIPMENTS, Feed, read_table
from tidemark.workspace import new_run_folder

BACKFILL_COLUMNS = [
    "order_id", "return_ts", "order_dt", "reason", "date_id", "return_days",
    "is_within_policy", "is_late_return",
]


def landing_months(landed: DataFrame) -> list[_dt.date]:
    """Distinct first days of the landing months, oldest first (a short list)."""
    rows = landed.select(F.trunc("landed_at", "month").alias("m")).distinct().orderBy("m").collect()
    return [r["m"] for r in rows if r["m"] is not None]


def _next_month(d: _dt.date) -> _dt.date:
    return (d.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)


def finished_months(lh: Lakehouse, feed: Feed = RETURN_LINES) -> list[str]:
    """Months whose gold upsert has committed, from the gold table's log."""
    gold = lh.gold(feed)
    return sorted({txn.split(":", 1)[1] for _, txn, state in gold.history()
                   if state == "committed" and txn.startswith("backfill:")})


def _backfill(lh: Lakehouse, landed: DataFrame, feed: Feed, refine: Callable[[DataFrame, str], None],
              keys: Sequence[str], enrich: Callable[[DataFrame], DataFrame], stop_after: int | None) -> None:
    """Load every landing month of ``feed`` not yet finished, oldest first.

    ``refine`` upserts one month of landed lines into silver as the named transaction.
    """
    done = set(finished_months(lh, feed))
    loaded = 0
    for month in landing_months(landed):
        tag = month.strftime("%Y-%m")
        if tag in done:
            continue
        if stop_after is not None and loaded >= stop_after:
            return
        start = _dt.datetime.combine(month, _dt.time())
        end = _dt.datetime.combine(_next_month(month), _dt.time())
        txn = f"backfill:{tag}"
        refine(landed.where((F.col("landed_at") >= local_time(start)) & (F.col("landed_at") < local_time(end))), txn)
        silver = lh.silver(feed)
        version = [v for v, t, s in silver.history() if t == txn and s == "committed"]
        if version:
            lh.gold(feed).commit(enrich_changes(silver.changes_of(version[0]), keys, enrich), txn=txn, mode="upsert")
        loaded += 1


def backfill_returns(spark: SparkSession, source_dir: str, lh: Lakehouse, stop_after: int | None = None) -> None:
    """Load every landing month of returns not yet finished, oldest first.

    ``stop_after`` ends the run after that many months (a scheduled window);
    the next call resumes where it stopped.
    """
    def refine(month: DataFrame, txn: str) -> None:
        lh.refine_returns_batch(returns.to_bronze(month), txn)

    landed = read_table(spark, source_dir, RETURNS)
    _backfill(lh, landed, RETURN_LINES, refine, returns.KEYS, returns.enrich, stop_after)


def backfill_shipments(spark: SparkSession, source_dir: str, lh: Lakehouse, stop_after: int | None = None) -> None:
    """The same for shipments, of which only lines landed in CSV files count."""
    def refine(month: DataFrame, txn: str) -> None:
        batch = shipments.latest_per_key(shipments.clean(shipments.to_bronze(month)))
        lh.silver(SHIPMENT_LINES).commit(batch, txn=txn, mode="upsert")

    landed = read_table(spark, source_dir, SHIPMENTS).where(F.col("source_file").rlike(glob_regex("*.csv")))
    _backfill(lh, landed, SHIPMENT_LINES, refine, shipments.KEYS, shipments.enrich, stop_after)


def backfill_returns_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold returns after loading the return history one landing month at a time."""
    lh = Lakehouse(spark, new_run_folder(spark, "backfill_returns_monthly"))
    backfill_returns(spark, source_dir, lh)
    return lh.gold(RETURN_LINES).read().select(*BACKFILL_COLUMNS)


def backfill_shipments_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold shipments after loading the shipment history one landing month at a time."""
    lh = Lakehouse(spark, new_run_folder(spark, "backfill_shipments_monthly"))
    backfill_shipments(spark, source_dir, lh)
    return lh.gold(SHIPMENT_LINES).read().select(*shipments.GOLD_COLUMNS)
