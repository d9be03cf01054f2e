"""Models, bundles, attributions and oversampling: properties and brute-force checks."""

from __future__ import annotations

import itertools
import math
import os
import tempfile
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from medsafe.operators.oversampling import smote
from medsafe.plans.models import Bundle, RiskModel, score, split_report


def _toy(spark, n=300, seed=0):
    """Rows made up for the test: the label is a rule of x1 and x2; x3 is noise."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = ((x[:, 0] + 0.5 * x[:, 1]) > 0.2).astype(int)
    rows = [(i, float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, x3 double, y int")


def _bundle(spark, df, depth=2, rounds=4):
    feats = ["x1", "x2", "x3"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="_label", maxIter=rounds, maxDepth=depth, seed=1),
    ]).fit(df.withColumn("_label", F.col("y").cast("double")))
    b = Bundle(pipe, {"feature_names": feats, "n_features": 3, "model_type": "gbt", "trained_at": "now"})
    return b.save(spark, tempfile.mkdtemp(prefix="bundle-"))


def test_planted_signal_is_learned_and_bundle_scores_the_same(spark):
    df = _toy(spark)
    b = _bundle(spark, df, depth=3, rounds=10)
    a = score(b, df, 0.5, ["id", "y"])
    from medsafe.operators.metrics import roc_auc

    assert roc_auc(a.withColumnRenamed("y", "label")).first()["auc"] > 0.9
    loaded = Bundle.load(spark, b.path)
    c = score(loaded, df, 0.5, ["id"])
    assert sorted(a.select("id", "score").collect()) == sorted(c.select("id", "score").collect())


def test_metrics_score_each_patient_once(spark):
    df = _toy(spark)
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(v):
        seen.add(1)
        return v

    split = df.select(F.col("id").alias("subject_id"), counted("x1").alias("x1"), "x2", "x3", F.col("y").alias("ADR_flag"),
                      F.when(F.col("id") % 3 == 0, "test").otherwise("train").alias("split"))
    scored = RiskModel.scored_with(SimpleNamespace(split=lambda: split), _bundle(spark, df), 0.5)
    assert split_report(scored, 0.5).count() == 2
    assert seen.value == df.count()


def _value(nodes, x, S):
    """Path-dependent expectation of one tree given the features in S (brute force)."""
    def walk(n):
        r = nodes[n]
        if r["leftChild"] < 0:
            return r["prediction"]
        f, t = r["split"]["featureIndex"], r["split"]["leftCategoriesOrThreshold"][0]
        lc, rc = nodes[r["leftChild"]], nodes[r["rightChild"]]
        if f in S:
            return walk(r["leftChild"] if x[f] <= t else r["rightChild"])
        cl, cr = lc["impurityStats"][0], rc["impurityStats"][0]
        return (cl * walk(r["leftChild"]) + cr * walk(r["rightChild"])) / (cl + cr)
    return walk(0)


def test_smote_parity_and_segments(spark):
    rng = np.random.default_rng(11)
    rows = [(f"r{i}", *[float(v) for v in rng.integers(0, 4, 2)], int(i % 5 == 0)) for i in range(120)]
    df = spark.createDataFrame(rows, "k string, a double, b double, y int")
    out = smote(df, "k", ["a", "b"], "y", 5, 42)
    counts = {(r["y"], r["synthetic"]): r["count"] for r in out.groupBy("y", "synthetic").count().collect()}
    assert counts[(1, False)] + counts[(1, True)] == counts[(0, False)]
    mino = np.array([r[1:3] for r in rows if r[3] == 1])
    for s in out.where("synthetic").collect():
        assert s["k"] is None
        p = np.array([s["a"], s["b"]])
        ok = False
        for i, x in enumerate(mino):
            d = np.sqrt(((mino - x) ** 2).sum(1))
            d[i] = np.inf
            kth = np.sort(d)[4]
            for j in np.where(d <= kth + 1e-12)[0]:
                v = mino[j] - x
                if np.allclose(v, 0):
                    ok = ok or np.allclose(p, x)
                else:
                    u = float(np.dot(p - x, v) / np.dot(v, v))
                    ok = ok or (-1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * v, p))
        assert ok
    again = smote(df.repartition(3), "k", ["a", "b"], "y", 5, 42).where("synthetic")
    assert sorted(again.collect()) == sorted(out.where("synthetic").collect())


def test_smote_leaves_small_minority_alone(spark):
    rows = [(f"r{i}", float(i), int(i < 5)) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, a double, y int")
    out = smote(df, "k", ["a"], "y", 5, 42)
    assert out.count() == 30 and out.where("synthetic").count() == 0


def test_best_round_patience():
    from medsafe.plans.models import best_round

    assert best_round([5, 4, 3, 3.5, 3.6, 2.9, 3.0], patience=2) == 3
    assert best_round([5, 4, 3, 3.5, 3.6, 2.9, 3.0], patience=3) == 6
    assert best_round([1.0] * 10, patience=50) == 1


def test_fit_with_oversampled_train_rows(spark):
    from medsafe.operators.sampling import stratified_split
    from medsafe.plans.models import fit_risk_model

    df = _toy(spark, 240, 9).withColumnRenamed("id", "subject_id").withColumnRenamed("y", "ADR_flag")
    split = stratified_split(df, "subject_id", "ADR_flag", [("train", 0.7), ("validation", 0.15), ("test", 0.15)])
    train = split.where("split = 'train'")
    grown = smote(train, "subject_id", ["x1", "x2", "x3"], "ADR_flag", 5, 42).drop("synthetic")
    counts = {r["ADR_flag"]: r["count"] for r in grown.groupBy("ADR_flag").count().collect()}
    assert len(set(counts.values())) == 1
    params = {"rounds": 12, "step": 0.3, "depth": 2, "row_sample": 0.8, "col_sample": 0.8, "seed": 42}
    b = fit_risk_model(split, ["x1", "x2", "x3"], params, True, grown, patience=3)
    assert 1 <= b.meta["n_trees"] <= 12
    s = score(b, split.where("split = 'test'"), 0.5, ["ADR_flag"])
    from medsafe.operators.metrics import roc_auc

    assert roc_auc(s.withColumnRenamed("ADR_flag", "label")).first()["auc"] > 0.85


def test_rows_for_a_fit_fill_all_cores_and_keep_their_places(spark):
    from medsafe.plans.models import CORE_ROWS, spread_for_fit

    rows = spark.range(CORE_ROWS * 20).select((F.col("id") % 9_973).alias("a"), F.rand(1).alias("b"))
    few = spread_for_fit(rows.coalesce(1))
    assert few.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert few.count() == rows.count()
    placed = [df.select(F.spark_partition_id(), "a", "b").collect() for df in (few, spread_for_fit(few.repartition(3)))]
    assert placed[0] == placed[1]


def test_rows_for_boosting_rounds_take_few_tasks_and_keep_their_places(spark):
    from medsafe.plans.models import ROUND_ROWS, spread_for_rounds

    rows = spark.range(ROUND_ROWS * 4).select((F.col("id") % 9_973).alias("a"), F.rand(1).alias("b")).localCheckpoint()
    placed = [spread_for_rounds(rows.repartition(n)) for n in (1, 7)]
    assert [df.rdd.getNumPartitions() for df in placed] == [2, 2]
    first, second = (df.select(F.spark_partition_id(), "a", "b").collect() for df in placed)
    assert first == second and len(first) == ROUND_ROWS * 4
