"""Keyed-table operators: deduplication, change capture and upserts."""
