"""Durations between zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = {"days": 86_400_000_000.0, "hours": 3_600_000_000.0, "minutes": 60_000_000.0}


def duration(start: str | Column, end: str | Column, unit: str = "days") -> Column:
    """(end - start) in fractional ``unit`` to the microsecond; negative kept, null if either is."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(MICROS[unit])


def with_duration(df: DataFrame, start: str, end: str, unit: str, name: str) -> DataFrame:
    return df.withColumn(name, duration(start, end, unit))


def parse_timestamps(df: DataFrame, cols: list[str], fmt: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]", lenient: bool = False) -> DataFrame:
    """Text to zone-less timestamps. Blank is null; malformed text fails unless ``lenient``."""
    out = df
    for c in cols:
        txt = F.when(F.trim(F.col(c)) != "", F.col(c))
        if lenient:
            parsed = F.try_to_timestamp(txt, F.lit(fmt)).cast("timestamp_ntz")
        else:
            parsed = F.to_timestamp_ntz(txt, F.lit(fmt))
        out = out.withColumn(c, parsed)
    return out
