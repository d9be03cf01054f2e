"""Reproducible splits, class weights, background samples and imputation fits.

Draws use ``u(key)`` (see ``functions.hashing``), so the same input and seed
give the same rows whatever the partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsafe.functions.hashing import uniform
from medsafe.operators.ranking import row_positions


def stratified_split(df: DataFrame, key: str, label: str, fractions: list[tuple[str, float]],
                     seed: int = 42, name: str = "split") -> DataFrame:
    """Give each row exactly one split; within each class the first j splits hold round(n * c_j).

    ``c_j`` are the cumulative fractions; halves round up. Rows are ordered within
    their class by ``u(key)`` and then the key, via a distributed rank.
    """
    cum, acc = [], Decimal(0)
    for split_name, f in fractions:
        acc += Decimal(str(f))
        cum.append((split_name, acc))
    ranked = row_positions(df, [uniform(key, seed, "split").asc(), F.col(key).asc_nulls_first()], "_pos", [label])
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    bounds = sizes.select(
        label,
        *[
            F.floor(F.col("_n").cast("decimal(38,0)") * F.lit(c).cast("decimal(20,10)") + F.lit(Decimal("0.5"))).cast("bigint").alias(f"_b{i}")
            for i, (_, c) in enumerate(cum)
        ],
    )
    e = F.lit(cum[-1][0])
    for i in reversed(range(len(cum) - 1)):
        e = F.when(F.col("_pos") <= F.col(f"_b{i}"), F.lit(cum[i][0])).otherwise(e)
    # One row of bounds per class, broadcast once its size is checked.
    out = ranked.join(bounds, label, "left").withColumn(name, e)
    return out.drop("_pos", *[f"_b{i}" for i in range(len(cum))])


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights N / (K * n_class) and scale_pos_weight = w1 / w0.

    Only the class counts (one row per class) reach the driver.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total, k = sum(counts.values()), len(counts)
    weights = {c: total / (k * n) for c, n in counts.items()}
    spw = weights[1] / weights[0] if 1 in weights and 0 in weights else None
    rows = [(c, n, weights[c], spw) for c, n in sorted(counts.items(), key=lambda x: (x[0] is None, x[0]))]
    schema = f"{label} {df.schema[label].dataType.simpleString()}, n bigint, weight double, scale_pos_weight double"
    return df.sparkSession.createDataFrame(rows, schema)


def column_modes(df: DataFrame, cols: list[str]) -> dict[str, object]:
    """Most frequent non-null value of each column; the smallest wins ties."""
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])).alias("s")).select("s.c", "s.v")
    counted = stacked.where(F.col("v").isNotNull()).groupBy("c", "v").agg(F.count(F.lit(1)).alias("k"))
    best = counted.groupBy("c").agg(F.min(F.struct((-F.col("k")).alias("nk"), "v")).alias("b")).collect()
    found = {r["c"]: r["b"]["v"] for r in best}
    return {c: found.get(c) for c in cols}


def fill_with_modes(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    modes = column_modes(fit_on if fit_on is not None else df, cols)
    out = df
    for c in cols:
        if modes[c] is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(modes[c])))
    return out
