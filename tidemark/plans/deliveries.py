"""From shipment to delivery: carriers' service levels, orders under way, and backlogs.

Carriers report on shipments in lines that may be corrected, repeated or late.
The last line to arrive that reports a delivery tells when it took place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import parse_date, parse_timestamp, strip_ws
from tidemark.operators.dedup import last_per_key
from tidemark.plans import items, returns, shipments
from tidemark.sources.feeds import ARRIVAL, DELIVERIES, read_table

DELIVERED = "delivered"
CLOSING = (DELIVERED, "returned to sender", "lost")


def reported_status(status: str = "status") -> Column:
    """A report's status in lower case, without surrounding white space."""
    return F.lower(strip_ws(status))


def last_reports(reports: DataFrame, *statuses: str) -> DataFrame:
    """(shipment_id, status_date, promised_date) of each shipment's last report to arrive with one of ``statuses``.

    Dates that can't be read are NULL; reports without a shipment are left out.
    """
    wanted = reports.where(F.col("shipment_id").isNotNull() & reported_status().isin(*statuses))
    return last_per_key(wanted, ["shipment_id"], ARRIVAL).select(
        "shipment_id", F.to_date(parse_timestamp("status_ts")).alias("status_date"), parse_date("promised_dt").alias("promised_date")
    )


def delivered_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold shipments with ``delivered``, ``status_date`` and ``promised_date`` of their delivery, if any."""
    last = last_reports(read_table(spark, source_dir, DELIVERIES), DELIVERED).withColumn("delivered", F.lit(True))
    joined = shipments.gold_shipments(spark, source_dir).join(last, "shipment_id", "left")
    return joined.fillna(False, ["delivered"])


def carrier_delivery_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery days and the share of deliveries on time, per carrier and carrier group.

    Shipments are first counted for each number of days, so the percentile is
    exact and needs one row a day of each carrier, not its shipments.
    """
    carrier = ["carrier", "carrier_group"]
    judged = F.col("status_date").isNotNull() & F.col("promised_date").isNotNull()
    by_days = delivered_shipments(spark, source_dir).groupBy(
        *carrier, F.datediff("status_date", "order_dt").alias("days")
    ).agg(
        F.count("*").alias("shipments"), F.count_if("delivered").alias("delivered"), F.count_if(judged).alias("judged"),
        F.count_if(judged & (F.col("status_date") <= F.col("promised_date"))).alias("on_time"),
    )
    known = F.when(F.col("days").isNotNull(), F.col("shipments"))
    each = Window.partitionBy(*carrier)
    reached = F.sum(known).over(each.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_days = by_days.withColumns({"known": known, "reached": reached, "all_known": F.sum(known).over(each)})
    sums = [F.sum(c).alias(c) for c in ("shipments", "delivered", "judged", "on_time")]
    return by_days.groupBy(*carrier).agg(
        *sums, (F.sum(F.col("days") * F.col("known")) / F.sum("known")).alias("avg_delivery_days"),
        F.min(F.when(10 * F.col("reached") >= 9 * F.col("all_known"), F.col("days"))).alias("p90_delivery_days"),
    ).select(
        *carrier, "shipments", "delivered", "avg_delivery_days", "p90_delivery_days", "judged", "on_time",
        F.try_divide("on_time", "judged").alias("on_time_share"),
    )


def order_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each order with items: its shipments, deliveries and returns so far, and its status.

    Each feed is reduced to one row for each order before they are joined.
    """
    ordered = items.gold_items(spark, source_dir).where("transaction_id is not null")
    ordered = ordered.groupBy(F.col("transaction_id").alias("order_id")).agg(F.min("transaction_date").alias("order_date"))
    shipped = delivered_shipments(spark, source_dir).where("order_id is not null").groupBy("order_id").agg(
        F.count("*").alias("shipments"), F.count_if("delivered").alias("delivered_shipments"),
        F.max("status_date").alias("last_delivery_date"),
    )
    returned = returns.gold_returns(spark, source_dir).where("order_id is not null").groupBy("order_id").agg(
        F.count("*").alias("returns"), F.to_date(F.min("return_ts")).alias("first_return_date")
    )
    orders = ordered.join(shipped, "order_id", "left").join(returned, "order_id", "left")
    orders = orders.fillna(0, ["shipments", "delivered_shipments", "returns"])
    sent, arrived = F.col("shipments"), F.col("delivered_shipments")
    status = F.when(sent == 0, "ordered").when(arrived == 0, "shipped").when(arrived < sent, "partly delivered")
    return orders.select(
        "order_id", "order_date", "shipments", "delivered_shipments", "last_delivery_date", "returns", "first_return_date",
        status.otherwise("delivered").alias("status"),
    )


def daily_delivery_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments under way and overdue at the end of each day, per carrier group.

    A shipment is open from its order date until a report closes it, and overdue
    from the day after its promised date.  Each one adds to the day on which it
    enters a state and takes away from the day on which it leaves, so the work
    follows the shipments, however long they are open.
    """
    reports = read_table(spark, source_dir, DELIVERIES)
    closed = last_reports(reports, *CLOSING).select("shipment_id", F.lit(True).alias("closed"), F.col("status_date").alias("until"))
    promised = reports.where("shipment_id is not null").groupBy("shipment_id").agg(F.max(parse_date("promised_dt")).alias("promised"))
    used = shipments.gold_shipments(spark, source_dir).where("shipment_id is not null and order_dt is not null")
    used = used.join(closed, "shipment_id", "left").where("closed is null or until is not null").join(promised, "shipment_id", "left")

    start, late = F.col("order_dt"), F.greatest(F.col("order_dt"), F.date_add("promised", 1))
    change = lambda day, ordered=0, opened=0, overdue=0: F.struct(
        day.alias("day"), F.lit(ordered).alias("ordered"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue")
    )
    leaves = F.col("until").isNotNull()
    stays = ~leaves | (F.col("until") > start)
    overdue = F.col("promised").isNotNull() & (~leaves | (F.col("until") > late))
    changes = F.array_compact(F.array(
        change(start, ordered=1), F.when(stays, change(start, opened=1)), F.when(stays & leaves, change(F.col("until"), opened=-1)),
        F.when(overdue, change(late, overdue=1)), F.when(overdue & leaves, change(F.col("until"), overdue=-1)),
    ))
    moved = used.select("carrier_group", F.inline(changes)).withColumn("shown", F.lit(False))
    # one row for each group and day of the whole span, so that quiet days are there too
    span = used.groupBy("carrier_group").agg(F.min("order_dt").alias("first"), F.max("order_dt").alias("last"))
    groups = Window.partitionBy(F.lit(0))
    span = span.withColumns({"first": F.min("first").over(groups), "last": F.max("last").over(groups)})
    quiet = span.select("carrier_group", F.explode(F.sequence("first", "last")).alias("day"))
    quiet = quiet.select("*", *[F.lit(0).alias(c) for c in ("ordered", "opened", "overdue")], F.lit(True).alias("shown"))
    daily = moved.unionByName(quiet).groupBy("carrier_group", "day").agg(
        *[F.sum(c).alias(c) for c in ("ordered", "opened", "overdue")], F.max("shown").alias("shown")
    )
    so_far = Window.partitionBy("carrier_group").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        F.col("day").alias("backlog_date"), "carrier_group", "ordered",
        F.sum("opened").over(so_far).alias("open_shipments"), F.sum("overdue").over(so_far).alias("overdue_shipments"), "shown",
    ).where("shown").drop("shown")


_SQL = (
    items.GOLD_ITEMS_SQL_CTE
    + ", " + returns.GOLD_RETURNS_SQL_CTE.strip()[len("WITH"):]
    + ", " + shipments.GOLD_SHIPMENTS_SQL_CTE.strip()[len("WITH"):]
    + r"""
, reports AS (
    SELECT shipment_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
        CASE WHEN regexp_matches(regexp_replace(status_ts, '^\s+|\s+$', '', 'g'),
                                 '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$')
             THEN CAST(TRY_CAST(replace(regexp_replace(status_ts, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) AS DATE) END AS status_date,
        CASE WHEN regexp_matches(regexp_replace(promised_dt, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN TRY_CAST(regexp_replace(promised_dt, '^\s+|\s+$', '', 'g') AS DATE) END AS promised_date,
        landed_at, source_file, line_no
    FROM delivery_feed WHERE shipment_id IS NOT NULL
), deliveries AS (
    SELECT * FROM reports WHERE status = 'delivered'
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
), shipped AS (
    SELECT s.*, d.shipment_id IS NOT NULL AS delivered, d.status_date, d.promised_date
    FROM gold_shipments s LEFT JOIN deliveries d ON s.shipment_id = d.shipment_id
)
"""
)

CARRIER_DELIVERY_SLA_SQL = _SQL + """
SELECT carrier, carrier_group, count(*) AS shipments, count(*) FILTER (delivered) AS delivered,
    avg(date_diff('day', order_dt, status_date)) AS avg_delivery_days,
    CAST(quantile_disc(date_diff('day', order_dt, status_date), 0.9) AS INTEGER) AS p90_delivery_days,
    count(*) FILTER (status_date IS NOT NULL AND promised_date IS NOT NULL) AS judged,
    count(*) FILTER (status_date <= promised_date) AS on_time,
    count(*) FILTER (status_date <= promised_date)
        / nullif(count(*) FILTER (status_date IS NOT NULL AND promised_date IS NOT NULL), 0) AS on_time_share
FROM shipped GROUP BY 1, 2
"""

ORDER_TRACKING_SQL = _SQL + """
, o AS (SELECT transaction_id AS order_id, min(transaction_date) AS order_date FROM gold_items_net
        WHERE transaction_id IS NOT NULL GROUP BY 1),
s AS (SELECT order_id, count(*) AS shipments, count(*) FILTER (delivered) AS arrived, max(status_date) AS last_delivery_date
      FROM shipped GROUP BY 1),
r AS (SELECT order_id, count(*) AS returns, CAST(min(return_ts) AS DATE) AS first_return_date FROM gold_returns_flagged GROUP BY 1)
SELECT order_id, order_date, coalesce(shipments, 0) AS shipments, coalesce(arrived, 0) AS delivered_shipments, last_delivery_date,
    coalesce(returns, 0) AS returns, first_return_date,
    CASE WHEN shipments IS NULL THEN 'ordered' WHEN arrived = 0 THEN 'shipped' WHEN arrived < shipments THEN 'partly delivered'
         ELSE 'delivered' END AS status
FROM o LEFT JOIN s USING (order_id) LEFT JOIN r USING (order_id)
"""

DAILY_DELIVERY_BACKLOG_SQL = _SQL + """
, closed AS (
    SELECT * FROM reports WHERE status IN ('delivered', 'returned to sender', 'lost')
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
), promises AS (SELECT shipment_id, max(promised_date) AS promised FROM reports GROUP BY 1),
used AS (
    SELECT s.carrier_group, s.order_dt, c.status_date AS closed_on, p.promised
    FROM gold_shipments s LEFT JOIN closed c ON s.shipment_id = c.shipment_id LEFT JOIN promises p ON s.shipment_id = p.shipment_id
    WHERE s.shipment_id IS NOT NULL AND s.order_dt IS NOT NULL AND (c.shipment_id IS NULL OR c.status_date IS NOT NULL)
), days AS (SELECT CAST(unnest(generate_series(min(order_dt), max(order_dt), INTERVAL 1 DAY)) AS DATE) AS d FROM used)
SELECT d AS backlog_date, g.carrier_group, count(u.order_dt) FILTER (order_dt = d) AS ordered,
    count(u.order_dt) FILTER (closed_on IS NULL OR closed_on > d) AS open_shipments,
    count(u.order_dt) FILTER ((closed_on IS NULL OR closed_on > d) AND promised < d) AS overdue_shipments
FROM days CROSS JOIN (SELECT DISTINCT carrier_group FROM used) g
LEFT JOIN used u ON u.carrier_group = g.carrier_group AND u.order_dt <= d
GROUP BY 1, 2
"""
