"""SMOTE oversampling (Chawla et al., 2002) with an exact, distributed neighbour search.

The minority class grows to the size of the majority with rows
``x + u * (y - x)``: ``x`` a minority row drawn uniformly, ``y`` one of its k
nearest other minority rows (Euclidean), ``u`` uniform in [0, 1]. All draws
use ``u(key)``-style hashes of the synthetic row's index, so they are
reproducible whatever the partitioning.

Neighbour search without all pairs:

1. Minority rows collapse to distinct feature vectors with a multiplicity;
   copies of a vector are each other's nearest neighbours at distance 0.
2. Vectors are ordered by the projection ``s = sum(features)``, which satisfies
   ``|s(x) - s(y)| <= sqrt(d) * ||x - y||``. The k vectors on either side of x
   in that order give an upper bound ``r`` on x's k-th neighbour distance.
3. Only vectors with ``|s(x) - s(y)| <= sqrt(d) * r`` can be closer; they are
   found by an equi-join on projection buckets, and the exact k nearest are
   kept with a per-row top-k. Both joins emit O(candidates) pairs, never the
   full cross product of the class.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medsafe.functions.hashing import uniform
from medsafe.operators.ranking import row_positions
from medsafe.session import materialize


def _dist(a: list, b: list):
    return F.sqrt(sum((x - y) * (x - y) for x, y in zip(a, b)))


def nearest_vectors(vectors: DataFrame, feats: list[str], k: int) -> DataFrame:
    """For each distinct vector (vid, feats, m): its k nearest other minority rows.

    Returns (vid, neighbours array<array<double>>) with exactly
    min(k, total_rows - 1) entries, copies of the vector itself first.
    """
    d = len(feats)
    s = sum(F.col(c) for c in feats)
    v = vectors.withColumn("_s", s.cast("double"))
    pos = materialize(row_positions(v, [F.col("_s").asc(), F.col("vid").asc()], "_p"))
    n_vec = pos.count()

    # Step 2: window of k positions on either side -> upper bound on k-th distance.
    offsets = F.explode(F.sequence(F.greatest(F.col("_p") - k, F.lit(1)), F.least(F.col("_p") + k, F.lit(n_vec))))
    near = pos.select("vid", "m", "_p", "_s", *feats, offsets.alias("_q")).where(F.col("_q") != F.col("_p"))
    other = pos.select(F.col("_p").alias("_q"), F.col("vid").alias("ovid"), F.col("m").alias("om"),
                       *[F.col(c).alias(f"o_{c}") for c in feats])
    a = [F.col(c) for c in feats]
    b = [F.col(f"o_{c}") for c in feats]
    cand = near.join(other, "_q").withColumn("_d", _dist(a, b))
    need = F.greatest(F.lit(k) - (F.col("m") - 1), F.lit(0))
    w = Window.partitionBy("vid").orderBy("_d", "ovid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bound = (
        cand.withColumn("_cum", F.sum("om").over(w))
        .withColumn("_need", need)
        .where(F.col("_cum") >= F.col("_need"))
        .groupBy("vid").agg(F.min("_d").alias("_r"))
    )
    # Vectors needing no other neighbour (enough copies) or with no bound (tiny sets) get r = inf.
    pos = pos.join(bound, "vid", "left")

    # Step 3: exact candidates within the projection band.
    # The band is a little wider than the bound, so that rounding excludes no true neighbour.
    radius = F.lit(math.sqrt(d)) * F.col("_r") * (1 + 1e-9) + 1e-9
    stats = pos.where(F.col("_r").isNotNull()).agg(F.percentile_approx(radius, 0.5, 1000).alias("h"),
                                                   F.min("_s").alias("lo"), F.max("_s").alias("hi")).first()
    h = float(stats["h"] or 0.0) or 1.0
    lo = float(stats["lo"] or 0.0)
    span = (float(stats["hi"] or 0.0) - lo) / h

    def bucket(x):
        return F.floor((x - F.lit(lo)) / F.lit(h)).cast("long")

    r_eff = F.coalesce(radius, F.lit(span * h + 1.0))
    probe = pos.where(F.col("m") - 1 < k).select(
        "vid", "m", "_s", *feats, r_eff.alias("_band"),
        F.explode(F.sequence(bucket(F.col("_s") - r_eff), bucket(F.col("_s") + r_eff))).alias("_b"))
    build = pos.select(bucket(F.col("_s")).alias("_b"), F.col("vid").alias("ovid"), F.col("m").alias("om"),
                       F.col("_s").alias("_os"), *[F.col(c).alias(f"o_{c}") for c in feats])
    pairs = (
        probe.join(build, "_b")
        .where((F.col("ovid") != F.col("vid")) & (F.abs(F.col("_os") - F.col("_s")) <= F.col("_band")))
        .withColumn("_d", _dist(a, b))
    )
    w2 = Window.partitionBy("vid").orderBy("_d", "ovid")
    w2c = w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        pairs.withColumn("_need", need)
        .withColumn("_cum", F.sum("om").over(w2c))
        .where(F.col("_cum") - F.col("om") < F.col("_need"))
        .withColumn("_take", F.least(F.col("om"), F.col("_need") - (F.col("_cum") - F.col("om"))))
    )
    others = ranked.groupBy("vid").agg(
        F.flatten(F.transform(
            F.array_sort(F.collect_list(F.struct("_d", "ovid", "_take", F.array(*b).alias("_y")))),
            lambda e: F.array_repeat(e["_y"], e["_take"].cast("int")))).alias("_others"))
    own = pos.select("vid", F.array_repeat(F.array(*a), F.least(F.col("m") - 1, F.lit(k)).cast("int")).alias("_own"))
    return own.join(others, "vid", "left").select(
        "vid", F.slice(F.concat("_own", F.coalesce("_others", F.array().cast("array<array<double>>"))), 1, k).alias("neighbours"))


def smote(df: DataFrame, key: str, feats: list[str], label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Input rows (``synthetic`` false) plus synthetic minority rows up to class parity."""
    base = df.select(key, *[F.col(c).cast("double").alias(c) for c in feats], label).withColumn("synthetic", F.lit(False))
    counts = {r[label]: r["n"] for r in base.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return base
    (minority, n_min), (_, n_maj) = sorted(counts.items(), key=lambda x: (x[1], str(x[0])))
    if n_min <= k or n_min == n_maj:
        return base
    g = n_maj - n_min
    mino = base.where(F.col(label) == minority)
    vectors = materialize(mino.groupBy(*feats).agg(F.count(F.lit(1)).alias("m")))
    vectors = materialize(row_positions(vectors, [F.col(c).asc() for c in feats], "vid"))
    nn = nearest_vectors(vectors, feats, k)
    rows = materialize(row_positions(mino.select(*feats), [uniform(F.concat_ws("|", *feats), seed, "smote-order").asc(),
                                                          *[F.col(c).asc() for c in feats]], "_row"))
    rows = rows.join(vectors.select("vid", *feats), feats).select("_row", "vid", *feats)
    spark = df.sparkSession
    idx = spark.range(g).withColumnRenamed("id", "_g")
    pick = idx.select("_g", (F.floor(uniform("_g", seed, "smote-base") * n_min) + 1).cast("long").alias("_row"),
                      uniform("_g", seed, "smote-gap").alias("_u"), uniform("_g", seed, "smote-nn").alias("_v"))
    syn = pick.join(rows, "_row").join(nn, "vid")
    j = (F.floor(F.col("_v") * F.size("neighbours")) + 1).cast("int")
    y = F.element_at("neighbours", j)
    out = syn.select(
        F.lit(None).cast(base.schema[key].dataType).alias(key),
        *[(F.col(c) + F.col("_u") * (y[i] - F.col(c))).alias(c) for i, c in enumerate(feats)],
        F.lit(minority).cast(base.schema[label].dataType).alias(label),
        F.lit(True).alias("synthetic"),
    )
    return base.unionByName(out)
