"""Baskets, delivery reports and backlogs on small feeds that are made up for the tests."""

import datetime as dt
from itertools import combinations

import pytest

from tidemark.plans import baskets, deliveries
from tidemark.workspace import new_run_folder

SHIPMENT = "shipment_id string, order_id long, order_dt string, carrier string"
REPORT = "shipment_id string, status string, status_ts string, promised_dt string"
ITEM = """dt date, order_ts timestamp_ntz, order_id long, item_seq int, customer_id long, product_id long, quantity string,
    unit_price string, unit_price_currency string, discount_pct string, tax_amount string, channel string, coupon_code string, gift_wrap string"""
RETURN = "order_id long, order_dt string, return_ts string, reason string, return_id string, product_id long, refund_amount string"


@pytest.mark.parametrize("block", [2, 5, 64])
def test_pairs_of_large_and_small_orders_equal_brute_force(spark, block):
    orders = {1: range(40), 2: [3], 3: [7, 3], 4: range(35, 41), None: [1, 2]}
    lines = [(order, product) for order, products in orders.items() for product in products] * 2 + [(3, None)]
    found = baskets.product_pairs(spark.createDataFrame(sorted({x for x in lines if None not in x}), "order_id long, product_id long"), block)
    wanted = sorted((o, a, b) for o, products in orders.items() if o for a, b in combinations(sorted(products), 2))
    assert sorted(map(tuple, found.collect())) == wanted
    rows = baskets.bought_together(spark.createDataFrame(lines, "order_id long, product_id long"), new_run_folder(spark, "baskets"))
    row = rows.where("product_a = 3 and product_b = 7").first()
    assert tuple(row)[2:] == (2, 3, 2, pytest.approx(2 / 3), 1.0, pytest.approx(2 * 4 / 6))


def feeds(spark, name, items=(), shipped=(), reports=(), returned=()):
    """A folder of feeds; lines land one after the other."""
    folder = new_run_folder(spark, name)
    for table, schema, rows in (
        ("order_item_feed", ITEM, items), ("shipment_feed", SHIPMENT, shipped), ("delivery_feed", REPORT, reports), ("return_feed", RETURN, returned)
    ):
        lines = [(*row, "landing/a.csv", i + 2, dt.datetime(2025, 1, 1)) for i, row in enumerate(rows)]
        schema += ", source_file string, line_no int, landed_at timestamp_ntz"
        spark.createDataFrame(lines, schema).write.parquet(f"{folder}/{table}.parquet")
    return folder


REPORTS = [
    ("A1", " Delivered", "2024-01-04 09:00:00", "2024-01-03"), ("A1", "DELIVERED", "2024-01-03", "2024-01-03"),  # corrected
    ("A1", "attempt failed", "2024-01-02", "2024-01-03"),  # lands after the delivery
    ("A2", "attempt failed", "2024-01-02", "2024-01-02"), ("B1", "delivered", "unknown", "2024-01-09"),
    ("C1", "lost", "2024-01-05", "04/01/2024"), (None, "delivered", "2024-01-01", "2024-01-01"), ("D1", None, None, None),
]
SHIPPED = [
    ("A1", 1, "2024-01-01", "BlueDart"), ("A2", 1, "2024-01-01", "BlueDart"), ("B1", 2, "2024-01-02", "BlueDart"),
    ("C1", 3, "2024-01-03", None), (None, 3, "2024-01-03", None), ("D1", 4, "", "GlobalAir"), ("E1", None, "2024-01-06", "GlobalAir"),
]


def test_last_delivery_report_counts(spark):
    folder = feeds(spark, "sla", shipped=SHIPPED, reports=REPORTS)
    rows = {r.carrier: tuple(r)[1:] for r in deliveries.carrier_delivery_sla(spark, folder).collect()}
    assert rows == {
        "BLUEDART": ("Domestic", 3, 2, 2.0, 2, 1, 1, 1.0), None: ("International", 2, 0, None, None, 0, 0, None),
        "GLOBALAIR": ("International", 2, 0, None, None, 0, 0, None),
    }


def test_lines_shipments_and_returns_do_not_multiply(spark):
    item = lambda order, seq, day: (day, None, order, seq, 1, 1, "1", "1", "INR", "0", "0", "web", None, None)
    day = dt.date(2024, 1, 1)
    items = [item(1, 1, None), item(1, 2, day), item(1, 3, day), item(2, 1, day), item(9, 1, day), item(None, 1, day)]
    returned = [(1, "2024-01-01", ts, "late", None, 1, None) for ts in ("2024-01-08", "2024-01-07 10:00:00", "unknown")]
    folder = feeds(spark, "tracking", items, SHIPPED, REPORTS, returned + [(8, "2024-01-01", "2024-01-02", "late", None, 1, None)])
    rows = {r.order_id: tuple(r)[1:] for r in deliveries.order_tracking(spark, folder).collect()}
    assert rows == {
        1: (day, 2, 1, dt.date(2024, 1, 3), 3, dt.date(2024, 1, 7), "partly delivered"),
        2: (day, 1, 1, None, 0, None, "delivered"), 9: (day, 0, 0, None, 0, None, "ordered"),
    }


def test_backlog_opens_and_closes(spark):
    folder = feeds(spark, "backlog", shipped=SHIPPED, reports=REPORTS)
    rows = {(r.backlog_date.day, r.carrier_group[0]): tuple(r)[2:] for r in deliveries.daily_delivery_backlog(spark, folder).collect()}
    # B1's closing date can't be read, so it is left out
    assert rows == {
        (1, "D"): (2, 2, 0), (2, "D"): (0, 2, 0), (3, "D"): (0, 1, 1), (4, "D"): (0, 1, 1), (5, "D"): (0, 1, 1), (6, "D"): (0, 1, 1),
        (1, "I"): (0, 0, 0), (2, "I"): (0, 0, 0), (3, "I"): (1, 1, 0), (4, "I"): (0, 1, 0), (5, "I"): (0, 0, 0), (6, "I"): (1, 1, 0),
    }
    assert deliveries.daily_delivery_backlog(spark, feeds(spark, "no_backlog")).count() == 0
