"""Reproducible per-row uniform numbers that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(key: Column | str, seed: int, purpose: str) -> Column:
    """u(key) in [0, 1): the first 8 hex digits of md5("seed:purpose:key") / 2^32.

    The same key, seed and purpose always give the same number, whatever the
    data's partitioning or order; DuckDB computes the same value with
    ``md5`` and ``from_hex``-style parsing, so oracles can reproduce draws.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{purpose}:"), F.coalesce(k.cast("string"), F.lit("")))
    hexed = F.substring(F.md5(text), 1, 8)
    return F.conv(hexed, 16, 10).cast("double") / F.lit(4294967296.0)
