"""Exact quantiles by linear interpolation, without holding a column in one task.

Values are first collapsed to (group, value, count); a distributed running count
(see ``ranking.running_totals``) gives every distinct value the span of
0-based positions it covers; the two order statistics around ``p * (n - 1)``
are then picked by a join against one small row of target positions per group.
Spark's own ``percentile``/``median`` keep every distinct value of a group in
a single aggregation buffer, which does not survive a 100 TB column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsafe.operators.ranking import running_totals


def _lerp(a, b, t):
    """Linear interpolation written as NumPy does (stable on both halves)."""
    d = b - a
    return F.when(t >= 0.5, b - d * (F.lit(1.0) - t)).otherwise(a + d * t)


def quantile_name(p: float) -> str:
    """Column name of a probability: 0.5 -> q50, 0.01 -> q1, 0.999 -> q99_9."""
    return "q" + f"{p * 100:g}".replace(".", "_")


def grouped_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    group_by: list[str] | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """Per group: ``n`` (non-null values) and one column per probability.

    Column names default to ``quantile_name(p)``; a group with no value gives nulls.
    """
    groups = list(group_by or [])
    names = names or [quantile_name(p) for p in probs]
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("v"))
    counted = vals.groupBy(*groups, "v").agg(F.count(F.lit(1)).alias("c"))
    cum = running_totals(counted, [F.col("v").asc()], {"cum": F.col("c")}, groups)
    cum = cum.withColumn("start", F.col("cum") - F.col("c"))

    sizes = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    targets = sizes.select(
        *groups,
        "n",
        *[
            e
            for i, p in enumerate(probs)
            for e in (
                F.floor(F.lit(p) * (F.col("n") - 1)).cast("bigint").alias(f"_lo{i}"),
                F.ceil(F.lit(p) * (F.col("n") - 1)).cast("bigint").alias(f"_hi{i}"),
                (F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1))).alias(f"_t{i}"),
            )
        ],
    )

    def covers(pos: str):
        return (F.col("start") <= F.col(pos)) & (F.col(pos) < F.col("cum"))

    hit_any = None
    for i in range(len(probs)):
        h = covers(f"_lo{i}") | covers(f"_hi{i}")
        hit_any = h if hit_any is None else hit_any | h
    # ``targets`` has one row per group: broadcast once its size is checked.
    picked = (
        cum.join(targets, groups, "inner") if groups
        else cum.crossJoin(F.broadcast(targets))  # a single row
    ).where(hit_any)
    aggs = []
    for i in range(len(probs)):
        aggs.append(F.max(F.when(covers(f"_lo{i}"), F.col("v"))).alias(f"_a{i}"))
        aggs.append(F.max(F.when(covers(f"_hi{i}"), F.col("v"))).alias(f"_b{i}"))
        aggs.append(F.first(f"_t{i}").alias(f"_t{i}"))
    ends = picked.groupBy(*groups).agg(*aggs)
    res = sizes.join(ends, groups, "left") if groups else sizes.crossJoin(ends)
    return res.select(
        *groups,
        "n",
        *[_lerp(F.col(f"_a{i}"), F.col(f"_b{i}"), F.col(f"_t{i}")).alias(names[i]) for i in range(len(probs))],
    )


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """Long table ``(column_name, n, q...)`` for several numeric columns at once."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("s")
    ).select("s.column_name", "s.value")
    q = grouped_quantiles(stacked, "value", probs, ["column_name"])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(q, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def column_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column, collected (one number per column)."""
    rows = column_quantiles(df, cols, [0.5]).collect()
    out = {r["column_name"]: r["q50"] for r in rows}
    return {c: (None if out.get(c) is None or (isinstance(out[c], float) and math.isnan(out[c])) else out[c]) for c in cols}


def fill_with_medians(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Replace nulls of each column by its exact median over ``fit_on`` (default ``df``)."""
    med = column_medians(fit_on if fit_on is not None else df, cols)
    out = df
    for c in cols:
        if med[c] is not None:
            out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(float(med[c]))))
        else:
            out = out.withColumn(c, F.col(c).cast("double"))
    return out


def approx_quantiles(df: DataFrame, value: str, probs: list[float], group_by: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, mergeable, bounded memory)."""
    return df.where(F.col(value).isNotNull()).groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("_q"),
    ).select(*group_by, "n", *[F.col("_q")[i].alias(quantile_name(p)) for i, p in enumerate(probs)])


