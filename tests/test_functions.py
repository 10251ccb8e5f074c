"""Edge rows of the cleaning and measure rules.

The dirty texts below are made up for the tests, in the shapes the feeds carry.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import (
    carrier_group,
    coupon_flag,
    date_id,
    discount_amount,
    gross_amount,
    is_weekend,
    net_amount,
    normalize_channel,
    normalize_coupon,
    normalize_label,
    parse_date,
    parse_decimal_text,
    parse_percent,
    parse_price,
    parse_quantity,
    parse_refund,
    parse_timestamp,
    return_days,
    return_policy_flags,
)
from tidemark.plans.quality import overflowing_amounts
from tidemark.sources.feeds import ORDER_ITEMS
from tidemark.sources.landing import rescue_columns


def values(spark, data, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in data], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_quantity(spark):
    got = values(spark, ["Two", "two", "TWO", "3", " 3", "three", "2.0", "", "x2", "+4", "99999999999", None], parse_quantity)
    assert got == [2, 2, 2, 3, 3, None, None, None, None, 4, None, None]


def test_price_digits_and_decimal(spark):
    raw = ["$120", "1,200", "$12.50", "-5", "n/a", "１２", "TBD", ""]
    assert values(spark, raw, lambda c: parse_price(c, "digits")) == [120, 1200, 1250, 5, None, None, None, None]
    assert values(spark, raw, lambda c: parse_price(c, "decimal")) == [120, 1200, 12.5, -5, None, None, None, None]


def test_percent(spark):
    raw = ["10%", "7.5%", "5 %", "ten", "", None]
    assert values(spark, raw, parse_percent) == [10, 75, 5, None, None, None]
    assert values(spark, raw, lambda c: parse_percent(c, "decimal")) == [10, 7.5, 5, None, None, None]


def test_coupon_and_flag(spark):
    raw = ["SAVE10", " ", None, " save10"]
    assert values(spark, raw, normalize_coupon) == ["save10", " ", None, " save10"]
    assert values(spark, raw, coupon_flag) == [1, 1, 0, 1]


def test_channel(spark):
    raw = ["web", "app", "WEB", "Store", "Mobile", " web", "App", None]
    assert values(spark, raw, normalize_channel) == ["website", "mobile", "web", "store", "mobile", " web", "app", None]


def test_labels_and_carrier_group(spark):
    raw = [" bluedart ", "Blue Dart", None, " delhivery ", "défectueux "]
    labels = values(spark, raw, normalize_label)
    assert labels == ["BLUEDART", "BLUE DART", None, "DELHIVERY", "DÉFECTUEUX"]
    groups = values(spark, raw, lambda c: carrier_group(normalize_label(c)))
    assert groups == ["Domestic", "International", "International", "Domestic", "International"]


def test_dates_and_times(spark):
    assert values(spark, ["2024-01-31", "31/01/2024", "2024/01/31", "", "2024-02-30", " 2024-01-05 ", None], parse_date) == [
        dt.date(2024, 1, 31), None, None, None, None, dt.date(2024, 1, 5), None,
    ]
    ts = values(spark, ["2024-01-05 10:11:12", "2024-01-05T10:11:12", "2024-01-05", "unknown", "", "2024-01-05 25:00:00"], parse_timestamp)
    assert ts == [dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5), None, None, None]


def test_decimal_text(spark):
    got = values(spark, ["486.72", " 12.5 ", "abc", "N/A", "-", "0", "1e3", "３"], parse_decimal_text)
    assert got == [Decimal("486.72"), Decimal("12.50"), None, None, None, Decimal("0.00"), None, None]


def test_refund(spark):
    got = values(spark, ["1299.00", "₹1299", "$12.50", "1,299.00", None, "n/a"], parse_refund)
    assert got == [Decimal("1299.00"), Decimal("1299.00"), Decimal("12.50"), Decimal("1299.00"), None, None]


@pytest.mark.parametrize(
    "qty,price,pct,tax,gross,disc,net",
    [
        (2, 120.0, 10.0, "18.00", "240.00", "24.00", "234.00"),
        (1, 10.05, 10.0, "0.00", "10.05", "1.01", "9.04"),
        (2, 120.0, None, "18.00", "240.00", None, None),
        (3, 333.0, 5.0, "1.00", "999.00", "49.95", "950.05"),
        (1, 0.05, 10.0, "0.00", "0.05", "0.01", "0.04"),
    ],
)
def test_money(spark, qty, price, pct, tax, gross, disc, net):
    df = spark.createDataFrame([(qty, price, pct, Decimal(tax))], "q int, p double, pct double, tax decimal(18,2)")
    g = gross_amount("q", "p")
    d = discount_amount(g, "pct")
    row = df.select(g.alias("g"), d.alias("d"), net_amount(g, d, F.col("tax")).alias("n")).first()
    assert (_text(row.g), _text(row.d), _text(row.n)) == (gross, disc, net)


def _text(v):
    return None if v is None else str(v)


def test_return_days_and_policy(spark):
    df = spark.createDataFrame(
        [
            (dt.date(2024, 1, 1), dt.datetime(2024, 1, 16, 23, 59, 59)),
            (dt.date(2024, 1, 1), dt.datetime(2024, 1, 17, 0, 0, 0)),
            (dt.date(2024, 1, 1), dt.datetime(2023, 12, 31, 0, 0, 0)),
            (dt.date(2024, 1, 1), None),
        ],
        "o date, r timestamp_ntz",
    )
    days = return_days("r", "o")
    within, late = return_policy_flags(days)
    got = [tuple(r) for r in df.select(days, within, late).collect()]
    assert got == [(15, 1, 0), (16, 0, 1), (-1, 1, 0), (None, 0, 0)]


def test_weekend_and_date_id(spark):
    raw = [dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 7), None]
    assert values(spark, raw, is_weekend, "date") == [0, 1, 1, 0]
    assert values(spark, raw, date_id, "date") == ["20240105", "20240106", "20240107", None]


@pytest.mark.parametrize("price,percent,gross,discount", [
    (1e22, 15.0, "10000000000000000000000.00", "1500000000000000000000.00"), (5.0, 1e12, "5.00", "50000000000.00"),
    (1e18, 1e9, "1000000000000000000.00", None), (1e26, 5.0, None, None),
])
def test_large_amounts_keep_all_digits_or_are_missing(spark, price, percent, gross, discount):
    row = spark.createDataFrame([(1, price, percent)], "q int, p double, pct double")
    row = row.withColumn("g", gross_amount("q", "p")).withColumn("d", discount_amount("g", "pct")).first()
    assert (_text(row.g), _text(row.d)) == (gross, discount)


def test_overflow_audit_lists_every_line_with_an_amount_too_large(spark):
    cases = [  # made-up quantities, prices, percentages and taxes
        ("2", "120", "10%", "1.00", None), ("two", None, "ten", "n/a", None), ("99999999999", "1", "0", "0", ["quantity"]),
        ("1", "9" * 30, "5", "0", ["unit_price", "gross_amount"]), ("1", "9" * 16, "9" * 14, "0", ["unit_price", "total_discount_amount"]),
        ("1", "1", "0", "1" * 20, ["tax_amount"]),
    ]
    rows = [(1, i, q, p, d, t, "a.csv", i) for i, (q, p, d, t, _) in enumerate(cases)]
    landed = spark.createDataFrame(rows, "order_id long, item_seq int, quantity string, unit_price string, discount_pct string, tax_amount string, file_path string, line_no int")
    bronze = rescue_columns(landed.withColumn("product_id", F.lit(1)), ORDER_ITEMS.typed, ())
    found = {r.seq_no: r.too_large for r in overflowing_amounts(bronze).collect()}
    assert found == {i: case[-1] for i, case in enumerate(cases) if case[-1]}
