"""tidemark: incremental e-commerce sales analytics on Apache Spark.

Landed order-item, return and shipment feeds move through bronze (raw, with
lineage and rescued values), silver (cleaned, deduplicated, keyed) and gold
(enriched business measures) tables, and on into a daily sales summary,
dimensions and reports.  Everything is expressed with the DataFrame API and
Structured Streaming over plain Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
