"""The fitted risk model on the sf0.01 tables: split sizes, accuracy and importance laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from medsafe.plans import risk
from medsafe.plans.models import Bundle, RiskModel, feature_importance, score

DRIVERS = {"num_drugs", "polypharmacy_flag", "major_polypharmacy_flag", "mean_adr_rate", "max_adr_rate", "anchor_age"}


@pytest.fixture(scope="module")
def model(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    if not os.path.isdir(folder):
        pytest.skip("no sf0.01 tables")
    return RiskModel(spark, folder), folder


def test_split_sizes_and_test_auc(spark, model):
    rm, folder = model
    metrics = {r["split"]: r for r in risk.risk_model_job(spark, folder).collect()}
    labels = rm.split().groupBy("ADR_flag").count().collect()
    n = {r["ADR_flag"]: r["count"] for r in labels}
    for y, cnt in n.items():
        got = rm.split().where((F.col("ADR_flag") == y) & (F.col("split") == "train")).count()
        assert got == int(cnt * 0.7 + 0.5)
    test = metrics["test"]
    if test["positives"] >= 30 and test["n_samples"] - test["positives"] >= 30:
        assert test["auc"] >= 0.9
    assert len({r["threshold"] for r in metrics.values()}) == 1


def test_importance_names_a_rule_driver(spark, model):
    rm, folder = model
    top = risk.risk_feature_importance(spark, folder).orderBy("rank").limit(3).collect()
    assert DRIVERS & {r["feature"] for r in top}
    total = sum(v for _, _, v in feature_importance(rm.bundle(), None))
    assert total == pytest.approx(1.0)


def test_reloaded_bundle_scores_the_same(spark, model):
    rm, _ = model
    b = rm.bundle()
    loaded = Bundle.load(spark, b.path)
    a = {r["subject_id"]: r["score"] for r in score(b, rm.split(), 0.5, ["subject_id"]).collect()}
    c = {r["subject_id"]: r["score"] for r in score(loaded, rm.split(), 0.5, ["subject_id"]).collect()}
    assert a == c and all(0.0 <= v <= 1.0 for v in a.values())
