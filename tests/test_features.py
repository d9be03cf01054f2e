"""Patient feature steps against reference SQL, and their edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medsafe.plans import features as fe
from medsafe.plans import features_sql as sql
from tests.compare import assert_same

CASES = [
    (fe.prescription_drug_signals, sql.PRESCRIPTION_DRUG_SIGNALS_SQL),
    (fe.drug_exposure_report, sql.DRUG_EXPOSURE_SQL),
    (fe.patient_exposure_mean, sql.PATIENT_EXPOSURE_MEAN_SQL),
    (fe.latest_lab_values, sql.LATEST_LAB_VALUES_SQL),
    (fe.lab_panel_wide_report, sql.LAB_PANEL_WIDE_SQL),
    (fe.patient_lab_panel, sql.PATIENT_LAB_PANEL_SQL),
    (fe.lab_extreme_flags, sql.LAB_EXTREME_FLAGS_SQL),
    (fe.rule_risk_label, sql.RULE_RISK_LABEL_SQL),
    (fe.patient_age_groups, sql.PATIENT_AGE_GROUPS_SQL),
    (fe.gender_encoding, sql.GENDER_ENCODING_SQL),
    (fe.lab_median_imputation, sql.LAB_MEDIAN_IMPUTATION_SQL),
    (fe.audit_tail_rows, sql.AUDIT_TAIL_ROWS_SQL),
]


@pytest.mark.parametrize("query,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, query, oracle):
    folder, duck = dataset
    assert_same(query(spark, folder), duck.sql(oracle), tol=1e-9)


def test_unknown_drug_and_missing_pharmacy(spark):
    rx = spark.createDataFrame([(1, 10, None, " Nodrug\t")], "subject_id long, hadm_id long, pharmacy_id long, drug string")
    lookup = spark.createDataFrame([("ALPHA", 0.5, 0.1)], "name_key string, adr_rate double, severe_rate double")
    sig = fe.prescription_signals(rx, lookup)
    r = fe.drug_exposure(sig).collect()[0]
    assert sig.first()["drug_normalized"] == "NODRUG"
    assert (r["num_drugs"], r["mean_adr_rate"], r["std_adr_rate"], r["max_severe_rate"]) == (0, 0.0, 0.0, 0.0)


def test_latest_value_ignores_null_values_and_null_times(spark):
    import datetime as dt

    d = dt.datetime
    labs = spark.createDataFrame(
        [(1, 10, 20, d(2150, 1, 1), 5.0), (2, 10, 20, d(2150, 1, 2), None), (3, 10, 20, None, 7.0)],
        "labevent_id long, subject_id long, hadm_id long, charttime timestamp_ntz, valuenum double",
    ).withColumn("label", F.lit("Creatinine")).withColumn("lab_name", F.lit("Creatinine"))
    assert fe.latest_labs(labs).first()["latest_value"] == 5.0


def test_label_noise_rate_and_reproducibility(spark):
    df = spark.range(20000).select(F.col("id").alias("subject_id"), F.lit(1).alias("ADR_flag"))
    a = fe.flip_labels(df, "subject_id", "ADR_flag", 0.1, 42, "noisy")
    share = a.where("noisy != ADR_flag").count() / 20000
    assert abs(share - 0.1) <= 4 * (0.09 / 20000) ** 0.5
    b = fe.flip_labels(df.repartition(7), "subject_id", "ADR_flag", 0.1, 42, "noisy")
    assert sorted(a.where("noisy = 0").select("subject_id").collect()) == sorted(b.where("noisy = 0").select("subject_id").collect())


def test_background_sample_size_and_stability(spark, dataset):
    folder, _ = dataset
    p = spark.read.parquet(f"{folder}/patients.parquet")
    a = fe.background_sample(p, "subject_id", 100, 42).collect()
    b = fe.background_sample(p.repartition(5), "subject_id", 100, 42).collect()
    assert len(a) == min(100, p.count()) and len({r["subject_id"] for r in a}) == len(a)
    assert sorted(a) == sorted(b)


def test_tail_fraction_empty_when_floor_is_zero(spark):
    df = spark.range(6).withColumnRenamed("id", "k")
    assert fe.tail_fraction(df, "k", 0.15).count() == 0
    assert [r["k"] for r in fe.tail_fraction(spark.range(20).withColumnRenamed("id", "k"), "k", 0.15).collect()] == [17, 18, 19]


def test_shared_patient_tables_are_read_once(spark, dataset):
    """Labels, flags and the merged set build on them, and none reads all lab events or prescriptions again."""
    tables = fe.PatientTables(spark, dataset[0])
    for shared in (tables.panel(), tables.exposure_mean()):
        assert not shared.inputFiles()
