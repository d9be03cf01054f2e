"""Age bands, polypharmacy flags and risk bands as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk bands: upper score bounds, colours and monitoring messages.
LOW_BELOW = 0.3
MODERATE_BELOW = 0.7
RISK_COLORS = {"Low": "#28a745", "Moderate": "#fd7e14", "High": "#dc3545", None: "#6c757d"}
RISK_MESSAGES = {
    "Low": "Low risk of adverse drug reaction. Continue routine monitoring.",
    "Moderate": "Moderate risk. Enhanced monitoring recommended.",
    "High": "High risk! Immediate review and intervention recommended.",
}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(age: Column | str) -> Column:
    """<40, 40-60 (both ends included), >60; null (or NaN) age gives null."""
    a = _c(age).cast("double")
    return (
        F.when(a.isNull() | F.isnan(a), F.lit(None).cast("string"))
        .when(a < 40, "<40")
        .when(a <= 60, "40-60")
        .otherwise(">60")
    )


def polypharmacy(n: Column | str, at: int = 5) -> Column:
    """1 when the drug count is at least ``at`` (5: polypharmacy, 10: major)."""
    return F.when(_c(n) >= at, 1).otherwise(0).cast("int")


def risk_category(score: Column | str) -> Column:
    s = _c(score).cast("double")
    return (
        F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
        .when(s < LOW_BELOW, "Low")
        .when(s < MODERATE_BELOW, "Moderate")
        .otherwise("High")
    )


def risk_color(category: Column | str) -> Column:
    c = _c(category)
    e = F.lit(RISK_COLORS[None])
    for k in ["High", "Moderate", "Low"]:
        e = F.when(c == k, F.lit(RISK_COLORS[k])).otherwise(e)
    return e


def risk_message(category: Column | str) -> Column:
    c = _c(category)
    e = F.lit(None).cast("string")
    for k in ["High", "Moderate", "Low"]:
        e = F.when(c == k, F.lit(RISK_MESSAGES[k])).otherwise(e)
    return e
