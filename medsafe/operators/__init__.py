"""Reusable table operators: distributed ranking and running totals, exact quantiles."""
