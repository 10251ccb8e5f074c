"""Sales summary jobs over the landed order-item feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import items, summary
from tidemark.workspace import new_run_folder


def daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the summary table, daily totals per (date_id, currency) over all gold order items, and return it sorted."""
    table = summary.summary_table(spark, new_run_folder(spark, "daily_sales_summary"))
    built = summary.refresh_daily_summary(items.gold_items(spark, source_dir), table, txn="first build")
    return summary.sort_summary(summary.as_report(built))


# DuckDB statement of ``daily_sales_summary``.
DAILY_SALES_SUMMARY_SQL = items.GOLD_ITEMS_SQL_CTE + """
SELECT date_id, unit_price_currency AS currency,
    CAST(sum(quantity) AS BIGINT) AS total_quantity,
    CAST(sum(gross_amount) AS DOUBLE) AS total_gross_amount,
    CAST(round(sum(total_discount_amount), 2) AS DOUBLE) AS total_discount_amount,
    CAST(sum(tax_amount) AS DOUBLE) AS total_tax_amount,
    CAST(round(sum(net_amount), 2) AS DOUBLE) AS total_net_amount
FROM gold_items_net
GROUP BY 1, 2
ORDER BY date_id NULLS FIRST, currency NULLS FIRST
"""
