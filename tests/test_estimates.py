"""Sketch-based reports against brute-force answers, and CSV-text type inference."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import items, quality, sales_reports


@pytest.fixture(scope="module")
def sf():
    return data_dir("sf0.01")


def test_distinct_customers_within_five_percent(spark, sf):
    est = sales_reports.approx_distinct_customers_daily(spark, sf)
    gold = items.gold_items(spark, sf).where(F.col("transaction_date").isNotNull())
    exact = gold.groupBy("date_id", F.col("unit_price_currency").alias("currency")).agg(
        F.count_distinct("customer_id").alias("n")
    )
    j = est.join(exact, [est.date_id.eqNullSafe(exact.date_id), est.currency.eqNullSafe(exact.currency)], "full_outer")
    assert j.where(F.col("n").isNull() | F.col("approx_customers").isNull()).count() == 0
    assert j.where(F.abs(F.col("approx_customers") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_order_value_quantiles_within_rank_error(spark, sf):
    got = {r.currency: r for r in sales_reports.approx_order_value_quantiles(spark, sf).collect()}
    gold = items.gold_items(spark, sf).where(F.col("transaction_id").isNotNull())
    orders = gold.groupBy("transaction_id").agg(
        F.min("unit_price_currency").alias("currency"), F.sum("net_amount").cast("double").alias("v")
    ).where(F.col("v").isNotNull())
    values = {}
    for r in orders.collect():
        values.setdefault(r.currency, []).append(r.v)
    assert set(got) == set(values)
    for cur, vs in values.items():
        vs.sort()
        assert got[cur].orders == len(vs)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            q = got[cur][name]
            assert q in vs
            share = sum(1 for v in vs if v <= q) / len(vs)
            assert abs(share - p) <= 0.01 + 1.0 / len(vs)


def test_heavy_hitters_cover_every_product_over_one_percent(spark, sf):
    got = {r.product_id: r for r in sales_reports.approx_heavy_hitter_products(spark, sf).collect()}
    gold = items.gold_items(spark, sf).where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    per = {r.product_id: r.u for r in gold.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(per.values())
    for pid, u in per.items():
        if u >= 0.01 * total:
            assert pid in got
        if u < 0.009 * total:
            assert pid not in got
    for pid, r in got.items():
        assert abs(r.approx_units - per[pid]) <= 0.001 * total
        assert abs(r.share - per[pid] / total) <= 0.001


def test_inferred_types(spark, sf):
    got = {(r.feed, r.column_name): r.inferred_type for r in quality.infer_feed_schema(spark, sf).collect()}
    assert got[("order_items", "dt")] == "date"
    assert got[("order_items", "order_ts")] == "timestamp"
    assert got[("order_items", "order_id")] == "bigint"
    assert got[("order_items", "item_seq")] == "int"
    assert got[("order_items", "customer_id")] == "int"
    assert got[("order_items", "quantity")] == "string"
    assert got[("order_items", "tax_amount")] == "string"
    assert got[("shipments", "carrier")] == "string"
    assert len(got) == 14 + 7 + 4
