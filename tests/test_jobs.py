"""Jobs that write tables: every promised table is written and reads back as returned."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from medsafe.plans import cases, drug_safety, features, hospital


def test_drug_safety_job_writes_sorted_summary(spark, dataset):
    folder, _ = dataset
    out = os.path.join(tempfile.mkdtemp(prefix="ds-"), "summary")
    got = drug_safety.drug_safety_job(spark, folder, out)
    counts = [r["ADR_Count"] for r in spark.read.parquet(out).collect()]
    assert counts == sorted(counts, reverse=True) and got.count() == len(counts)


def test_hospital_summary_job_writes_side_tables(spark, dataset):
    folder, _ = dataset
    out = tempfile.mkdtemp(prefix="hs-")
    summary = hospital.hospital_summary_job(spark, folder, out)
    for name in ["admission_summary", "diagnoses_with_titles", "prescriptions", "key_lab_events", "lab_first_last",
                 "icustays", "procedures_with_titles", "vital_signs", "vitals_per_stay", "patient_summary"]:
        assert os.path.isdir(os.path.join(out, name))
    assert summary.count() == spark.read.parquet(f"{folder}/patients.parquet").count()
    rx = spark.read.parquet(os.path.join(out, "prescriptions"))
    assert "duration_hours" in rx.columns
    admissions = spark.read.parquet(os.path.join(out, "admission_summary"))
    found = admissions.select("hadm_id", "num_procedures").distinct().agg(F.sum("num_procedures")).first()[0]
    done = spark.read.parquet(f"{folder}/procedures_icd.parquet").join(admissions.select("hadm_id").distinct(), "hadm_id").count()
    assert found == done > 0


def test_patient_feature_job_writes_features_label_and_merged(spark, dataset):
    folder, _ = dataset
    out = tempfile.mkdtemp(prefix="pf-")
    merged = features.patient_feature_job(spark, folder, out)
    feats = spark.read.parquet(os.path.join(out, "features"))
    label = spark.read.parquet(os.path.join(out, "label"))
    assert feats.count() == label.count() == merged.count()
    assert "ADR_flag" not in feats.columns and set(label.columns) == {"subject_id", "ADR_flag"}
    assert feats.join(label, "subject_id").count() == merged.count()


def test_seriousness_dataset_job_writes_features_and_labels(spark, dataset):
    folder, _ = dataset
    out = tempfile.mkdtemp(prefix="sd-")
    ds = cases.seriousness_dataset_job(spark, folder, out)
    feats = spark.read.parquet(os.path.join(out, "features"))
    labels = spark.read.parquet(os.path.join(out, "labels"))
    assert feats.count() == labels.count() == ds.count()
    assert len([c for c in feats.columns if c != "safety_report_id"]) == 18
    assert labels.where(~F.col("target_serious").isin(0, 1)).count() == 0
