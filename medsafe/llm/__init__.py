"""Operators for preparing text corpora: scoring, cleaning, deduplication, formatting and mixing."""
