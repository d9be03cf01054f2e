"""The seriousness forest on the sf0.1 case tables: report shape and accuracy laws."""

from __future__ import annotations

import os

import pytest

from medsafe.plans import risk
from medsafe.plans.models import Bundle, SeriousnessModel, score_cases


def test_validation_report_and_reload(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    if not os.path.isdir(folder):
        pytest.skip("no sf0.1 tables")
    rep = {r["class_name"]: r for r in risk.seriousness_model_job(spark, folder).collect()}
    assert set(rep) == {"0", "1", "macro avg", "weighted avg"}
    assert rep["weighted avg"]["support"] == rep["0"]["support"] + rep["1"]["support"]
    assert len({r["auc"] for r in rep.values()}) == 1
    if rep["0"]["support"] >= 30 and rep["1"]["support"] >= 30:
        assert rep["0"]["auc"] >= 0.85 and rep["weighted avg"]["f1"] >= 0.8
    sm = SeriousnessModel(spark, folder)
    b = sm.bundle()
    again = Bundle.load(spark, b.path)
    a = sorted(score_cases(b, sm.split(), 0.5, ["safety_report_id"]).collect())
    c = sorted(score_cases(again, sm.split(), 0.5, ["safety_report_id"]).collect())
    assert a == c
