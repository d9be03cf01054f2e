"""Free-text ages at reaction onset to years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit words tested in order, and how many of them make a year.
AGE_UNITS = [("month", 12.0), ("week", 52.0), ("day", 365.0), ("hour", 8760.0)]


def age_in_years(text: Column | str) -> Column:
    """First unsigned number of the trimmed, lower-cased text, divided by its unit.

    ``18 Month`` is 1.5, ``26 weeks`` 0.5, ``3 Decade`` 3 (no known unit: 1).
    No number, or a null text, gives null.
    """
    t = F.lower(F.trim(F.col(text) if isinstance(text, str) else text))
    num = F.regexp_extract(t, r"(\d+(\.\d+)?)", 1)
    value = F.when(num != "", num.cast("double"))
    divisor = F.lit(1.0)
    for word, d in reversed(AGE_UNITS):
        divisor = F.when(t.contains(word), F.lit(d)).otherwise(divisor)
    return value / divisor
