"""Distributed ranks and running totals.

A window with no partition key (or one keyed by a binary label) runs in one
task. Here rows are range-partitioned on the sort key into buckets, each bucket
computes its local running totals with an ordinary window, and the totals of
the preceding buckets (one small row per bucket, collected and broadcast) are
added. The bucketed table is checkpointed first so every job sees the same
bucket assignment, even after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medsafe.session import materialize


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, n)


def running_totals(
    df: DataFrame,
    order: list[Column],
    sums: dict[str, Column],
    partition_by: list[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` (name -> expression) in ``order``.

    With ``partition_by`` the totals restart for every combination of those
    columns; there should be few such combinations (classes, splits). Ties in
    ``order`` are broken arbitrarily, so pass a total order when it matters.
    """
    parts = list(partition_by or [])
    b = _buckets(df, buckets)
    tmp = [f"_v{i}" for i in range(len(sums))]
    keyed = df.select("*", *[e.alias(t) for t, e in zip(tmp, sums.values())])
    sort = [F.col(p).asc_nulls_first() for p in parts] + order
    ranged = materialize(keyed.repartitionByRange(b, *sort).withColumn("_bucket", F.spark_partition_id()))

    totals = ranged.groupBy("_bucket", *parts).agg(*[F.sum(t).alias(t) for t in tmp]).collect()
    # Offsets: for each partition value, the sum over all earlier buckets.
    offsets: list[tuple] = []
    acc: dict[tuple, list] = {}
    for row in sorted(totals, key=lambda r: r["_bucket"]):
        key = tuple(row[p] for p in parts)
        prev = acc.get(key, [0] * len(tmp))
        offsets.append((row["_bucket"], *key, *prev))
        acc[key] = [a + (row[t] or 0) for a, t in zip(prev, tmp)]
    off_fields = [T.StructField("_bucket", T.IntegerType())]
    off_fields += [ranged.schema[p] for p in parts]
    off_fields += [T.StructField(f"_o{i}", ranged.schema[t].dataType) for i, t in enumerate(tmp)]
    spark = df.sparkSession
    off_df = spark.createDataFrame(offsets, T.StructType(off_fields))

    w = (
        Window.partitionBy("_bucket", *parts)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select("*", *[F.sum(t).over(w).alias(f"_l{i}") for i, t in enumerate(tmp)])
    joined = local.join(F.broadcast(off_df), ["_bucket", *parts], "left")  # one row per bucket
    out = joined.select(
        *df.columns,
        *[
            (F.coalesce(F.col(f"_o{i}"), F.lit(0)) + F.col(f"_l{i}")).alias(name)
            for i, name in enumerate(sums)
        ],
    )
    return out


def row_positions(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partition_by: list[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """1-based position of each row in ``order`` (within ``partition_by``), distributed."""
    out = running_totals(df, order, {name: F.lit(1).cast("bigint")}, partition_by, buckets)
    return out


def dense_position(df: DataFrame, col: str, name: str = "position") -> DataFrame:
    """Position of each (distinct) value of ``col`` in ascending order."""
    return row_positions(df, [F.col(col).asc()], name)
