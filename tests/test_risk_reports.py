"""Risk reports of all patients, by a model of few rounds."""

from __future__ import annotations

import os
import tempfile

from medsafe.plans import models, risk


def test_patients_are_dealt_to_all_cores(spark, dataset, monkeypatch):
    monkeypatch.setattr(models, "CORE_ROWS", 10)
    assert models.RiskModel(spark, dataset[0]).split().rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_exported_patients_are_explained_once(spark, dataset, monkeypatch, capsys):
    monkeypatch.setitem(models.RISK_PARAMS, "rounds", 2)
    out = tempfile.mkdtemp(prefix="reports-")
    rows = risk.risk_scoring_job(spark, dataset[0], out_dir=out)
    capsys.readouterr()
    rows.explain()
    assert "MapInPandas" not in capsys.readouterr().out
    found = rows.select("subject_id", "explanation").collect()
    assert len(found) == len([f for f in os.listdir(out) if f.startswith("ADR_Report_")])
    assert all(r["explanation"].startswith("Risk driven by: ") for r in found)
