"""Operators for preparing text corpora: quality, toxicity, dedup, tokens, search and URL rules."""
