"""Data-quality jobs over the landed feeds and masters.

Audits size deduplication, rescue and parsing losses before they reach the
facts; validation splits landed rows into valid rows and a quarantine with a
reject reason.  All of them are single-pass aggregations or scans of the
landed tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    parse_date,
    parse_decimal_text,
    parse_percent,
    parse_price,
    parse_quantity,
    parse_timestamp,
    strip_ws,
)
from tidemark.functions.cleaning import DECIMAL_PATTERN, INT_PATTERN
from tidemark.functions.measures import discount_amount, gross_amount, net_amount, too_large
from tidemark.plans import items
from tidemark.plans.dimensions import current_versions, dim_products_frame, parse_master_price
from tidemark.sources.inference import infer_column_types
from tidemark.sources.landing import RESCUED
from tidemark.workspace import new_run_folder
from tidemark.sources.feeds import (
    BRANDS,
    CUSTOMERS,
    FEEDS,
    ITEMS,
    PRODUCTS,
    RETURNS,
    SHIPMENTS,
    read_table,
)

# The currency codes the summaries expect.
KNOWN_CURRENCIES = ("INR", "USD", "GBP", "AUD", "SGD")


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check (checks are (reason, failed) pairs), else NULL."""
    out = F.lit(None).cast("string")
    for reason, failed in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def _split(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reject_reason", _first_failure(checks))
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return valid, rejected


def item_checks() -> list[tuple[str, Column]]:
    q = F.col("quantity")
    return [
        ("missing_key", F.col("order_id").isNull() | F.col("item_seq").isNull()),
        ("missing_date", F.col("dt").isNull()),
        ("bad_quantity", parse_quantity(q).isNull()),
        ("bad_unit_price", F.col("unit_price").isNull() | ~F.col("unit_price").rlike("[0-9]")),
        ("bad_tax", F.col("tax_amount").isNotNull() & parse_decimal_text("tax_amount").isNull()),
    ]


def return_checks() -> list[tuple[str, Column]]:
    return [
        ("missing_order_id", F.col("order_id").isNull()),
        ("bad_order_dt", parse_date("order_dt").isNull()),
        ("bad_return_ts", parse_timestamp("return_ts").isNull()),
        ("missing_reason", F.col("reason").isNull() | (strip_ws("reason") == "")),
    ]


def shipment_checks() -> list[tuple[str, Column]]:
    return [
        ("missing_key", F.col("shipment_id").isNull() | F.col("order_id").isNull()),
        ("bad_order_dt", parse_date("order_dt").isNull()),
        ("missing_carrier", F.col("carrier").isNull() | (strip_ws("carrier") == "")),
    ]


def enforce_contract(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected-with-reason); together they cover the input."""
    return _split(df, checks)


def write_checked(df: DataFrame, checks: list[tuple[str, Column]], folder: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows and the quarantine (with reasons) as two tables.

    They are ``folder/valid`` and ``folder/quarantine``, returned as DataFrames
    read back from storage.  Each is a write of its own: one write to both would
    have every task sort its rows by table first, which takes memory for all of them.
    """
    tagged = df.withColumn("reject_reason", _first_failure(checks))
    tables = {
        "valid": tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"),
        "quarantine": tagged.where(F.col("reject_reason").isNotNull()),
    }
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{folder}/{name}")
    valid, rejected = [df.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}") for name, rows in tables.items()]
    return valid, rejected


def _validate(spark, source_dir, table, checks, name, columns) -> DataFrame:
    folder = new_run_folder(spark, name)
    _, rejected = write_checked(read_table(spark, source_dir, table), checks, folder)
    return rejected.select(*columns, "reject_reason").distinct()


def validate_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined order-item lines (exact copies once) with the first failing check."""
    return _validate(spark, source_dir, ITEMS, item_checks(), "validate_order_items",
                     ["source_file", "line_no", "order_id", "item_seq"])


def validate_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined return lines with missing keys, bad dates or times, or no reason."""
    return _validate(spark, source_dir, RETURNS, return_checks(), "validate_returns",
                     ["source_file", "line_no", "order_id"])


def validate_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined shipment lines with missing keys, bad order dates or no carrier."""
    return _validate(spark, source_dir, SHIPMENTS, shipment_checks(), "validate_shipments",
                     ["source_file", "line_no", "shipment_id"])


def rescue_bad_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed item lines (copies once) whose tax did not fit or that carried gift_wrap."""
    df = read_table(spark, source_dir, ITEMS)
    bad_tax = F.col("tax_amount").isNotNull() & parse_decimal_text("tax_amount").isNull()
    has_gift = F.col("gift_wrap").isNotNull()
    cols = F.filter(
        F.array(F.when(has_gift, F.lit("gift_wrap")), F.when(bad_tax, F.lit("tax_amount"))),
        lambda x: x.isNotNull(),
    )
    return (
        df.where(bad_tax | has_gift)
        .select(
            "source_file", "line_no", cols.alias("rescued_columns"),
            F.when(bad_tax, F.col("tax_amount")).alias("tax_text"), "gift_wrap",
        )
        .dropDuplicates(["source_file", "line_no"])
    )


def quantity_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw quantity text, its rows, what the silver rule makes of it, and losses."""
    df = read_table(spark, source_dir, ITEMS)
    per = df.groupBy(F.col("quantity").alias("raw_quantity")).agg(F.count(F.lit(1)).alias("rows"))
    parsed = parse_quantity("raw_quantity")
    return per.select(
        "raw_quantity", "rows", parsed.alias("parsed"),
        (F.col("raw_quantity").isNotNull() & parsed.isNull()).cast("int").alias("lost"),
    )


def currency_code_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw currency text with its rows and whether it is a known code."""
    df = read_table(spark, source_dir, ITEMS)
    per = df.groupBy(F.col("unit_price_currency").alias("currency")).agg(F.count(F.lit(1)).alias("rows"))
    known = F.coalesce(F.col("currency").isin(*KNOWN_CURRENCIES), F.lit(False)).cast("int")
    return per.withColumn("is_known", known)


def late_arrival_report(spark: SparkSession, source_dir: str, late_days: int = 2) -> DataFrame:
    """Per landing day: rows, rows landing more than ``late_days`` after the order, max lag."""
    df = read_table(spark, source_dir, ITEMS)
    lag = F.datediff(F.to_date("landed_at"), F.col("dt"))
    return df.groupBy(F.to_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > late_days, 1)).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two hashes of 64 bits that tell rows apart, also by which of their columns are NULL."""
    nulls = F.array(*[F.col(c).isNull() for c in columns])  # a hash passes over NULLs
    return [F.xxhash64(nulls, *columns).alias("hash"), F.xxhash64(F.lit(1), *reversed(columns), nulls).alias("other_hash")]


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: rows, distinct rows, distinct business keys and rows with a NULL key part.

    One aggregation per feed.  Keys are compared as structs, so NULLs are equal;
    rows are compared by their key and 128 bits of hashes, as whole rows would
    take several times the room when they move.
    """
    parts = []
    for feed in FEEDS:
        df = read_table(spark, source_dir, feed.table)
        keys = list(feed.raw_key)
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        parts.append(df.agg(
            F.lit(feed.name).alias("feed"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*keys, *row_hashes(df.columns))).alias("distinct_rows"),
            F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
            F.count(F.when(null_key, 1)).alias("null_key_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_conflict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item keys landed with two or more distinct value combinations, and which columns differ.

    The first aggregation collapses repeated lines into distinct (key, values)
    combinations, carrying each one's first and last landing time; the second
    counts combinations per key and finds the columns that vary.
    """
    df = read_table(spark, source_dir, ITEMS)
    keys = list(items.KEYS)
    landed = [c for c in df.columns if c not in ("source_file", "line_no", "landed_at")]
    values = [c for c in landed if c not in keys]
    combos = df.groupBy(*keys, *values).agg(
        F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last")
    )
    # a column takes more than one value (NULL counting as one) when its
    # least and greatest differ, or when it is NULL on some rows only
    per = combos.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_landed_at"),
        F.max("_last").alias("last_landed_at"),
        *[
            (
                (F.min(c) != F.max(c))
                | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
            ).alias(f"__d_{c}")
            for c in values
        ],
    ).where(F.col("versions") >= 2)
    changed = F.filter(
        F.array(*[F.when(F.col(f"__d_{c}"), F.lit(c)) for c in sorted(values)]),
        lambda x: x.isNotNull(),
    )
    return per.select(*keys, "versions", changed.alias("changed_columns"), "first_landed_at", "last_landed_at")


def hot_key_report(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent customer and product ids on item lines, with their row share."""
    named = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("customer_id", "product_id")]
    values = read_table(spark, source_dir, ITEMS).select(F.inline(F.array(*named)))
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("total"))
    order = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc_nulls_first("value"))
    top = counts.withColumn("rank_no", F.row_number().over(order)).where(F.col("rank_no") <= k)
    return top.join(totals, "column_name").select("column_name", "rank_no", "value", "rows", (F.col("rows") / F.col("total")).alias("share"))


def orphan_product_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products named by item lines or returns that the product master lacks."""
    known = read_table(spark, source_dir, PRODUCTS).select("product_id").distinct()
    it = read_table(spark, source_dir, ITEMS).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("item_rows")
    )
    rt = read_table(spark, source_dir, RETURNS).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("return_rows")
    )
    both = it.join(rt, "product_id", "full_outer").join(known, "product_id", "left_anti")
    return both.select(
        "product_id", F.coalesce("item_rows", F.lit(0)).alias("item_rows"),
        F.coalesce("return_rows", F.lit(0)).alias("return_rows"),
    )


def orphan_customer_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers named by item lines that the customer master lacks, with line and order counts."""
    known = read_table(spark, source_dir, CUSTOMERS).select("customer_id").distinct()
    # aggregate first: a bulk buyer then costs one row, not a tenth of the feed
    per = read_table(spark, source_dir, ITEMS).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.count_distinct("order_id").alias("orders")
    )
    return per.join(known, "customer_id", "left_anti")


def brand_category_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products whose brand is unknown or owned by another category."""
    prods = dim_products_frame(read_table(spark, source_dir, PRODUCTS)).where(F.col("brand_code").isNotNull())
    brands = read_table(spark, source_dir, BRANDS).select(
        F.col("brand_code").alias("b_code"), F.col("category_code").alias("brand_category"), F.lit(True).alias("_known")
    )
    j = prods.join(brands, F.col("brand_code") == F.col("b_code"), "left")
    issue = (
        F.when(F.col("_known").isNull(), "unknown_brand")
        .when(~F.col("category_code").eqNullSafe(F.col("brand_category")), "category_mismatch")
    )
    return j.select(
        "product_id", "brand_code", F.col("category_code").alias("product_category"), "brand_category",
        issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def price_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive product versions whose parsed prices differ."""
    df = read_table(spark, source_dir, PRODUCTS).select(
        "product_id", "updated_at", parse_master_price("price").alias("price")
    )
    w = Window.partitionBy("product_id").orderBy("updated_at")
    prev = df.withColumn("old_price", F.lag("price").over(w)).withColumn("_n", F.row_number().over(w))
    return prev.where((F.col("_n") > 1) & ~F.col("old_price").eqNullSafe(F.col("price"))).select(
        "product_id", F.col("updated_at").alias("changed_at"), "old_price", F.col("price").alias("new_price")
    )


ADDRESS_FIELDS = ("country_code", "shipping_address", "shipping_city", "shipping_postcode", "shipping_state")


def customer_address_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive customer versions whose address or country differ, naming the fields."""
    df = read_table(spark, source_dir, CUSTOMERS)
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    prev = df.select(
        "customer_id", "updated_at", F.row_number().over(w).alias("_n"),
        *[F.col(c) for c in ADDRESS_FIELDS],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in ADDRESS_FIELDS],
    )
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in sorted(ADDRESS_FIELDS)]),
        lambda x: x.isNotNull(),
    )
    return prev.where(F.col("_n") > 1).select(
        "customer_id", F.col("updated_at").alias("changed_at"), changed.alias("changed_fields")
    ).where(F.size("changed_fields") > 0)


def latest_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order items where later corrections win: the last arrival per key, cleaned."""
    landed = read_table(spark, source_dir, ITEMS)
    cleaned = items.clean(items.to_bronze(items.last_arrivals(landed)))
    return cleaned.select(
        "order_id", "item_seq", "dt", "customer_id", "product_id", "quantity", "unit_price",
        "unit_price_currency", "discount_pct", "tax_amount", "channel", "coupon_code", "file_path", "line_no",
    )


def silver_order_items_decimal(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-arrival items with price and discount parsed keeping the point and sign."""
    first = items.first_arrivals(read_table(spark, source_dir, ITEMS))
    return first.select(
        "order_id", "item_seq",
        F.col("unit_price").alias("raw_unit_price"), parse_price("unit_price", "decimal").alias("unit_price"),
        F.col("discount_pct").alias("raw_discount_pct"), parse_percent("discount_pct", "decimal").alias("discount_pct"),
    )



EXACT_DOUBLE = float(1 << 53)  # from here on a number read as a double may have lost its last digits


def overflowing_amounts(bronze: DataFrame) -> DataFrame:
    """Bronze item lines of which an amount can't be computed exactly, with their landed texts.

    ``too_large`` names what has too many digits, in the order in which amounts
    are computed: a landed number itself, or an amount although its parts are
    fine.  Such amounts are NULL or rounded, and sums don't show it.
    """
    strip = lambda c: strip_ws(F.coalesce(c, F.lit("")))
    tax = F.coalesce(F.col("tax_amount").cast("string"), F.get_json_object(RESCUED, "$.tax_amount"))
    rows = bronze.select(
        F.col("order_id").alias("transaction_id"), F.col("item_seq").alias("seq_no"), "product_id", "quantity", "unit_price",
        "discount_pct", tax.alias("tax_amount"), F.col("tax_amount").alias("_tax"), "file_path", "line_no",
        parse_quantity("quantity").alias("_quantity"), parse_price("unit_price").alias("_price"), parse_percent("discount_pct").alias("_percent"),
    )
    rows = rows.withColumn("_gross", gross_amount("_quantity", "_price"))
    rows = rows.withColumn("_discount", discount_amount("_gross", "_percent"))
    rows = rows.withColumn("_net", net_amount("_gross", "_discount", "_tax"))
    reasons = {
        "quantity": F.col("_quantity").isNull() & strip(F.col("quantity")).rlike(INT_PATTERN),
        "unit_price": F.col("_price") >= EXACT_DOUBLE,
        "discount_percent": F.col("_percent") >= EXACT_DOUBLE,
        "tax_amount": F.col("_tax").isNull() & strip(F.col("tax_amount")).rlike(DECIMAL_PATTERN),
        "gross_amount": too_large("_gross", "_quantity", "_price"),
        "total_discount_amount": too_large("_discount", "_gross", "_percent"),
        "net_amount": too_large("_net", "_gross", "_discount", "_tax"),
    }
    found = F.array_compact(F.array(*[F.when(is_so, F.lit(name)) for name, is_so in reasons.items()]))
    rows = rows.withColumn("too_large", found).where(F.size("too_large") > 0)
    return rows.select(*[c for c in rows.columns if not c.startswith("_")])


def amount_overflow_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines that reports would count with a missing or rounded amount, as it is too large."""
    return overflowing_amounts(items.to_bronze(items.first_arrivals(read_table(spark, source_dir, ITEMS))))


def infer_feed_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column types each landed feed's CSV text implies, per feed and column."""
    parts = []
    for feed in FEEDS:
        df = read_table(spark, source_dir, feed.table)
        parts.append(infer_column_types(df, feed.landed_columns, feed.name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of the audits and validations above.
_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_QTY_SQL = (
    "CASE WHEN lower({c}) = 'two' THEN 2 WHEN regexp_matches(" + _TRIM + ", '^[+-]?[0-9]+$') "
    "THEN TRY_CAST(" + _TRIM + " AS INTEGER) END"
)
_BAD_TAX_SQL = "(tax_amount IS NOT NULL AND NOT coalesce(regexp_matches(" + _TRIM.format(c="tax_amount") + ", " + _DEC + "), false))"
_DATE_OK = "(regexp_matches(" + _TRIM + ", '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND TRY_CAST(" + _TRIM + " AS DATE) IS NOT NULL)"
_TS_OK = (
    "(regexp_matches(" + _TRIM + ", '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$') "
    "AND TRY_CAST(replace(" + _TRIM + ", 'T', ' ') AS TIMESTAMP) IS NOT NULL)"
)

VALIDATE_ORDER_ITEMS_SQL = f"""
SELECT DISTINCT source_file, line_no, order_id, item_seq,
    CASE WHEN order_id IS NULL OR item_seq IS NULL THEN 'missing_key'
         WHEN dt IS NULL THEN 'missing_date'
         WHEN ({_QTY_SQL.format(c='quantity')}) IS NULL THEN 'bad_quantity'
         WHEN unit_price IS NULL OR NOT regexp_matches(unit_price, '[0-9]') THEN 'bad_unit_price'
         WHEN {_BAD_TAX_SQL} THEN 'bad_tax' END AS reject_reason
FROM order_item_feed WHERE reject_reason IS NOT NULL
"""

VALIDATE_RETURNS_SQL = f"""
SELECT DISTINCT source_file, line_no, order_id,
    CASE WHEN order_id IS NULL THEN 'missing_order_id'
         WHEN NOT coalesce({_DATE_OK.format(c='order_dt')}, false) THEN 'bad_order_dt'
         WHEN NOT coalesce({_TS_OK.format(c='return_ts')}, false) THEN 'bad_return_ts'
         WHEN reason IS NULL OR {_TRIM.format(c='reason')} = '' THEN 'missing_reason' END AS reject_reason
FROM return_feed WHERE reject_reason IS NOT NULL
"""

VALIDATE_SHIPMENTS_SQL = f"""
SELECT DISTINCT source_file, line_no, shipment_id,
    CASE WHEN shipment_id IS NULL OR order_id IS NULL THEN 'missing_key'
         WHEN NOT coalesce({_DATE_OK.format(c='order_dt')}, false) THEN 'bad_order_dt'
         WHEN carrier IS NULL OR {_TRIM.format(c='carrier')} = '' THEN 'missing_carrier' END AS reject_reason
FROM shipment_feed WHERE reject_reason IS NOT NULL
"""

RESCUE_BAD_VALUES_SQL = f"""
SELECT DISTINCT ON (source_file, line_no) source_file, line_no,
    list_filter([CASE WHEN gift_wrap IS NOT NULL THEN 'gift_wrap' END,
                 CASE WHEN {_BAD_TAX_SQL} THEN 'tax_amount' END], lambda x: x IS NOT NULL) AS rescued_columns,
    CASE WHEN {_BAD_TAX_SQL} THEN tax_amount END AS tax_text, gift_wrap
FROM order_item_feed WHERE {_BAD_TAX_SQL} OR gift_wrap IS NOT NULL
"""

QUANTITY_PARSE_AUDIT_SQL = f"""
SELECT quantity AS raw_quantity, CAST(count(*) AS BIGINT) AS rows,
    {_QTY_SQL.format(c='quantity')} AS parsed,
    CASE WHEN quantity IS NOT NULL AND ({_QTY_SQL.format(c='quantity')}) IS NULL THEN 1 ELSE 0 END AS lost
FROM order_item_feed GROUP BY quantity
"""

CURRENCY_CODE_AUDIT_SQL = """
SELECT unit_price_currency AS currency, CAST(count(*) AS BIGINT) AS rows,
    CASE WHEN unit_price_currency IN ('INR', 'USD', 'GBP', 'AUD', 'SGD') THEN 1 ELSE 0 END AS is_known
FROM order_item_feed GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(landed_at AS DATE) AS landed_date, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(CASE WHEN date_diff('day', dt, CAST(landed_at AS DATE)) > 2 THEN 1 END) AS BIGINT) AS late_rows,
    CAST(max(date_diff('day', dt, CAST(landed_at AS DATE))) AS INTEGER) AS max_lag_days
FROM order_item_feed GROUP BY 1
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT 'order_items' AS feed, CAST(count(*) AS BIGINT) AS rows,
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM order_item_feed)) AS distinct_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT order_id, item_seq FROM order_item_feed)) AS distinct_keys,
    CAST(count(CASE WHEN order_id IS NULL OR item_seq IS NULL THEN 1 END) AS BIGINT) AS null_key_rows
FROM order_item_feed
UNION ALL
SELECT 'returns', CAST(count(*) AS BIGINT),
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM return_feed)),
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT order_id, return_ts FROM return_feed)),
    CAST(count(CASE WHEN order_id IS NULL OR return_ts IS NULL THEN 1 END) AS BIGINT)
FROM return_feed
UNION ALL
SELECT 'shipments', CAST(count(*) AS BIGINT),
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM shipment_feed)),
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT shipment_id, order_id FROM shipment_feed)),
    CAST(count(CASE WHEN shipment_id IS NULL OR order_id IS NULL THEN 1 END) AS BIGINT)
FROM shipment_feed
"""

KEY_CONFLICT_REPORT_SQL = """
WITH combos AS (
    SELECT DISTINCT order_id, item_seq, dt, order_ts, customer_id, product_id, quantity, unit_price,
        unit_price_currency, discount_pct, tax_amount, channel, coupon_code, gift_wrap
    FROM order_item_feed
), per AS (
    SELECT order_id, item_seq, CAST(count(*) AS BIGINT) AS versions,
        list_filter([
            CASE WHEN count(DISTINCT channel) + max(CASE WHEN channel IS NULL THEN 1 ELSE 0 END) > 1 THEN 'channel' END,
            CASE WHEN count(DISTINCT coupon_code) + max(CASE WHEN coupon_code IS NULL THEN 1 ELSE 0 END) > 1 THEN 'coupon_code' END,
            CASE WHEN count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_id' END,
            CASE WHEN count(DISTINCT discount_pct) + max(CASE WHEN discount_pct IS NULL THEN 1 ELSE 0 END) > 1 THEN 'discount_pct' END,
            CASE WHEN count(DISTINCT dt) + max(CASE WHEN dt IS NULL THEN 1 ELSE 0 END) > 1 THEN 'dt' END,
            CASE WHEN count(DISTINCT gift_wrap) + max(CASE WHEN gift_wrap IS NULL THEN 1 ELSE 0 END) > 1 THEN 'gift_wrap' END,
            CASE WHEN count(DISTINCT order_ts) + max(CASE WHEN order_ts IS NULL THEN 1 ELSE 0 END) > 1 THEN 'order_ts' END,
            CASE WHEN count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product_id' END,
            CASE WHEN count(DISTINCT quantity) + max(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) > 1 THEN 'quantity' END,
            CASE WHEN count(DISTINCT tax_amount) + max(CASE WHEN tax_amount IS NULL THEN 1 ELSE 0 END) > 1 THEN 'tax_amount' END,
            CASE WHEN count(DISTINCT unit_price) + max(CASE WHEN unit_price IS NULL THEN 1 ELSE 0 END) > 1 THEN 'unit_price' END,
            CASE WHEN count(DISTINCT unit_price_currency) + max(CASE WHEN unit_price_currency IS NULL THEN 1 ELSE 0 END) > 1 THEN 'unit_price_currency' END
        ], lambda x: x IS NOT NULL) AS changed_columns
    FROM combos GROUP BY 1, 2 HAVING count(*) >= 2
), times AS (
    SELECT order_id, item_seq, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM order_item_feed GROUP BY 1, 2
)
SELECT p.order_id, p.item_seq, versions, changed_columns, first_landed_at, last_landed_at
FROM per p JOIN times t ON p.order_id IS NOT DISTINCT FROM t.order_id AND p.item_seq IS NOT DISTINCT FROM t.item_seq
"""

HOT_KEY_REPORT_SQL = """
WITH c AS (SELECT customer_id AS value, count(*) AS rows FROM order_item_feed GROUP BY 1),
p AS (SELECT product_id AS value, count(*) AS rows FROM order_item_feed GROUP BY 1),
t AS (SELECT count(*) AS total FROM order_item_feed)
SELECT 'customer_id' AS column_name, CAST(rank_no AS INTEGER) AS rank_no, value, CAST(rows AS BIGINT) AS rows, rows / total AS share
FROM (SELECT *, row_number() OVER (ORDER BY rows DESC, value NULLS FIRST) AS rank_no FROM c), t WHERE rank_no <= 5
UNION ALL
SELECT 'product_id', CAST(rank_no AS INTEGER), value, CAST(rows AS BIGINT), rows / total
FROM (SELECT *, row_number() OVER (ORDER BY rows DESC, value NULLS FIRST) AS rank_no FROM p), t WHERE rank_no <= 5
"""

ORPHAN_PRODUCT_REFERENCES_SQL = """
WITH it AS (SELECT product_id, count(*) AS n FROM order_item_feed WHERE product_id IS NOT NULL GROUP BY 1),
rt AS (SELECT product_id, count(*) AS n FROM return_feed WHERE product_id IS NOT NULL GROUP BY 1),
ids AS (SELECT product_id FROM it UNION SELECT product_id FROM rt)
SELECT ids.product_id, CAST(coalesce(it.n, 0) AS BIGINT) AS item_rows, CAST(coalesce(rt.n, 0) AS BIGINT) AS return_rows
FROM ids LEFT JOIN it USING (product_id) LEFT JOIN rt USING (product_id)
WHERE ids.product_id NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL)
"""

ORPHAN_CUSTOMER_REFERENCES_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS item_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM order_item_feed
WHERE customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)
GROUP BY 1
"""

_PRICE_SQL = r"""CASE WHEN regexp_matches(regexp_replace(price, '[$,\s]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_replace(price, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END"""

BRAND_CATEGORY_MISMATCH_SQL = f"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
                            FROM product_master) WHERE rn = 1 AND brand_code IS NOT NULL)
SELECT c.product_id, c.brand_code, c.category_code AS product_category, b.category_code AS brand_category,
    CASE WHEN b.brand_code IS NULL THEN 'unknown_brand' ELSE 'category_mismatch' END AS issue
FROM cur c LEFT JOIN brand_master b ON c.brand_code = b.brand_code
WHERE b.brand_code IS NULL OR c.category_code IS DISTINCT FROM b.category_code
"""

PRICE_CHANGE_REPORT_SQL = f"""
WITH v AS (SELECT product_id, updated_at, {_PRICE_SQL} AS price FROM product_master),
l AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY updated_at) AS old_price,
             row_number() OVER (PARTITION BY product_id ORDER BY updated_at) AS n FROM v)
SELECT product_id, updated_at AS changed_at, old_price, price AS new_price
FROM l WHERE n > 1 AND old_price IS DISTINCT FROM price
"""

CUSTOMER_ADDRESS_CHANGES_SQL = """
WITH l AS (
    SELECT customer_id, updated_at,
        row_number() OVER w AS n,
        list_filter([
            CASE WHEN country_code IS DISTINCT FROM lag(country_code) OVER w THEN 'country_code' END,
            CASE WHEN shipping_address IS DISTINCT FROM lag(shipping_address) OVER w THEN 'shipping_address' END,
            CASE WHEN shipping_city IS DISTINCT FROM lag(shipping_city) OVER w THEN 'shipping_city' END,
            CASE WHEN shipping_postcode IS DISTINCT FROM lag(shipping_postcode) OVER w THEN 'shipping_postcode' END,
            CASE WHEN shipping_state IS DISTINCT FROM lag(shipping_state) OVER w THEN 'shipping_state' END
        ], lambda x: x IS NOT NULL) AS changed_fields
    FROM customer_master WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at))
SELECT customer_id, updated_at AS changed_at, changed_fields FROM l WHERE n > 1 AND len(changed_fields) > 0
"""

LATEST_ORDER_ITEMS_SQL = items.GOLD_ITEMS_SQL_CTE.replace(
    "ORDER BY landed_at, source_file, line_no", "ORDER BY landed_at DESC, source_file DESC, line_no DESC"
).replace("lower(coupon_code) AS coupon_code", "lower(coupon_code) AS coupon_code, source_file, line_no") + """
SELECT order_id, item_seq, dt, customer_id, product_id, quantity, unit_price, unit_price_currency,
    discount_pct, tax_amount, channel, coupon_code, source_file AS file_path, line_no
FROM silver_items
"""

_DEC_TEXT = r"regexp_replace({c}, '[^0-9.\-]', '', 'g')"
_DEC_PARSE = (
    "CASE WHEN regexp_matches(" + _DEC_TEXT + ", " + _DEC + ") THEN CAST(TRY_CAST(" + _DEC_TEXT
    + " AS DECIMAL(38,10)) AS DOUBLE) END"
)

SILVER_ORDER_ITEMS_DECIMAL_SQL = f"""
SELECT order_id, item_seq, unit_price AS raw_unit_price, {_DEC_PARSE.format(c='unit_price')} AS unit_price,
    discount_pct AS raw_discount_pct, {_DEC_PARSE.format(c='discount_pct')} AS discount_pct
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, item_seq ORDER BY landed_at, source_file, line_no) AS rn
      FROM order_item_feed) WHERE rn = 1
"""
