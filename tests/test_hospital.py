"""Hospital summaries against reference SQL, plus edge cases the tables do not reach."""

from __future__ import annotations

import datetime as dt

import pytest

from medsafe.operators.quantiles import column_quantiles, grouped_quantiles
from medsafe.plans import hospital as h
from medsafe.plans import hospital_sql as sql
from tests.compare import assert_same

CASES = [
    (h.admission_summary_report, sql.ADMISSION_SUMMARY_SQL),
    (h.patient_summary_report, sql.PATIENT_SUMMARY_SQL),
    (h.diagnoses_with_titles, sql.DIAGNOSES_WITH_TITLES_SQL),
    (h.labs_with_labels, sql.LABS_WITH_LABELS_SQL),
    (h.key_lab_events_report, sql.KEY_LAB_EVENTS_SQL),
    (h.lab_first_last_report, sql.LAB_FIRST_LAST_SQL),
    (h.lab_measurement_stats, sql.LAB_MEASUREMENT_STATS_SQL),
    (h.fact_table_profile, sql.FACT_TABLE_PROFILE_SQL),
    (h.mean_events_per_admission, sql.MEAN_EVENTS_PER_ADMISSION_SQL),
    (h.hospital_stay_statistics, sql.HOSPITAL_STAY_STATISTICS_SQL),
    (h.icu_stay_statistics, sql.ICU_STAY_STATISTICS_SQL),
    (h.care_unit_distribution, sql.CARE_UNIT_DISTRIBUTION_SQL),
    (h.admission_summary_describe, sql.ADMISSION_SUMMARY_DESCRIBE_SQL),
    (h.top_diagnoses, sql.TOP_DIAGNOSES_SQL),
    (h.top_lab_items, sql.TOP_LAB_ITEMS_SQL),
    (h.top_prescribed_drugs, sql.TOP_PRESCRIBED_DRUGS_SQL),
    (h.prescription_durations, sql.PRESCRIPTION_DURATIONS_SQL),
    (h.prescription_profile, sql.PRESCRIPTION_PROFILE_SQL),
    (h.top_procedures, sql.TOP_PROCEDURES_SQL),
    (h.vitals_per_stay_report, sql.VITALS_PER_STAY_SQL),
    (h.vital_sign_stats_report, sql.VITAL_SIGN_STATS_SQL),
]


@pytest.mark.parametrize("query,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, query, oracle):
    folder, duck = dataset
    assert_same(query(spark, folder), duck.sql(oracle), tol=1e-9)


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = grouped_quantiles(df, "x", [0.5, 0.25, 1.0, 0.0]).collect()[0]
    assert r["n"] == 4 and r["q50"] == 2.5 and r["q25"] == 1.75 and r["q100"] == 10.0 and r["q0"] == 1.0


def test_quantiles_with_heavy_duplicates_and_groups(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    vals = [float(v) for v in rng.integers(0, 5, 300)] + [float(v) for v in rng.normal(size=50)]
    rows = [("a" if i % 3 else "b", v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["column_name"]: r for r in column_quantiles(df.select("x"), ["x"], [0.01, 0.5, 0.99]).collect()}
    for p, name in [(0.01, "q1"), (0.5, "q50"), (0.99, "q99")]:
        assert got["x"][name] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)
    per = {r["g"]: r for r in grouped_quantiles(df, "x", [0.5], ["g"]).collect()}
    for g in "ab":
        ref = [v for (k, v) in rows if k == g]
        assert per[g]["q50"] == pytest.approx(float(np.median(ref)), abs=1e-12)


def test_first_last_null_time_wins_last(spark):
    d = dt.datetime
    labs = spark.createDataFrame(
        [(1, 10, 20, 50912, d(2150, 1, 1), 5.0, "Creatinine", "Creatinine"),
         (2, 10, 20, 50912, d(2150, 1, 2), None, "Creatinine", "Creatinine"),
         (3, 10, 20, 50912, None, 7.0, "Creatinine", "Creatinine")],
        "labevent_id long, subject_id long, hadm_id long, itemid long, charttime timestamp_ntz, valuenum double, label string, lab_name string",
    )
    r = h.lab_first_last(labs).collect()[0]
    assert (r["first_value"], r["last_value"]) == (5.0, 7.0)


def test_patient_without_admissions_zero_filled(spark):
    p = spark.createDataFrame([(1, "F", 30, 2150, "2014 - 2016", None)], "subject_id long, gender string, anchor_age int, anchor_year int, anchor_year_group string, dod date")
    e = spark.createDataFrame([], "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz, hospital_expire_flag int")
    ev = spark.createDataFrame([], "subject_id long, hadm_id long")
    icu = spark.createDataFrame([], "subject_id long, hadm_id long, los double")
    r = h.patient_summary(p, e, ev, ev, ev, icu).collect()[0]
    assert r["num_admissions"] == 0 and r["avg_los_days"] is None and r["total_icu_los_days"] == 0.0


def test_approx_profile_within_bounds(spark, dataset):
    folder, _ = dataset
    exact = {r["table_name"]: r for r in h.fact_table_profile(spark, folder).collect()}
    approx = {r["table_name"]: r for r in h.fact_table_profile_approx(spark, folder).collect()}
    for t, e in exact.items():
        a = approx[t]
        assert (a["row_count"], a["icd9_rows"], a["icd10_rows"]) == (e["row_count"], e["icd9_rows"], e["icd10_rows"])
        for c in ["subjects", "admissions", "stays"]:
            if e[c] is None:
                assert a[c] is None
            elif e[c] < 1000:
                assert a[c] == e[c]
            else:
                assert abs(a[c] - e[c]) <= 0.05 * e[c]


def test_approx_lab_quantiles_rank_error(spark, dataset):
    import math

    folder, _ = dataset
    labs = h.key_lab_events_report(spark, folder).where("valuenum IS NOT NULL")
    values = {}
    for r in labs.select("lab_name", "valuenum").collect():
        values.setdefault(r["lab_name"], []).append(r["valuenum"])
    for r in h.lab_result_quantiles_approx(spark, folder).collect():
        v = sorted(values.get(r["lab_name"], []))
        assert r["n"] == len(v)
        for p, name in [(0.01, "q01"), (0.5, "q50"), (0.99, "q99")]:
            target = math.ceil(p * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(v) + 1


def test_any_text_survives_a_text_table(spark, tmp_path):
    """Titles made up to hold every character that text tables give a meaning to."""
    titles = ["plain", 'a "quoted" word', "two\nlines", "a, comma", "back\\slash", "\\", '"', " spaces ", "tab\t", "a\r\nb", None]
    rows = [(str(i), 9, t) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, "icd_code string, icd_version int, long_title string")
    df.write.options(**h.TEXT_FORMAT).csv(str(tmp_path / "titles"))
    assert sorted(h.read_text_table(spark, str(tmp_path / "titles"), "d_icd_procedures").collect()) == sorted(df.collect())


def test_vital_signs_keep_only_named_items(spark, dataset):
    folder, duck = dataset
    v = h.key_vital_signs_report(spark, folder)
    assert v.where("vital_sign is null").count() == 0
    assert v.count() == duck.sql(f"SELECT count(*) FROM chartevents WHERE itemid IN {tuple(h.VITAL_SIGNS)}").fetchall()[0][0]
