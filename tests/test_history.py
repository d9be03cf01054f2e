"""What was known at a moment, against SQL that looks at all earlier rows, and the laws that time gives."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from medsafe.plans import history, history_sql
from medsafe.sources.tables import load
from tests.compare import assert_same, rows_of


@pytest.mark.parametrize(("job", "sql"), [
    (history.admission_history_job, history_sql.ADMISSION_HISTORY_SQL),
    (history.lab_change_after_drug_job, history_sql.LAB_CHANGE_AFTER_DRUG_SQL),
])
def test_matches_reference_sql(spark, dataset, tmp_path, job, sql):
    folder, duck = dataset
    found = job(spark, folder, str(tmp_path / "out"))
    assert found.count() > 0
    assert_same(found, duck.sql(sql))


def test_later_rows_change_nothing(spark, dataset):
    """Rows from a moment on are invisible to admissions that start up to then."""
    folder, _ = dataset
    adm, dx, rx, icu, labs = (load(spark, folder, t) for t in ("admissions", "diagnoses_icd", "prescriptions", "icustays", "labevents"))
    moment = adm.selectExpr("percentile_approx(admittime, 0.5)").first()[0]
    early = adm.where(F.col("admittime") <= F.lit(moment))
    seen = history.admission_history(early, dx, rx, icu, labs.where(F.col("charttime") < F.lit(moment))).toPandas()
    whole = history.admission_history(adm, dx, rx, icu, labs).where(F.col("admittime") <= F.lit(moment)).toPandas()
    assert len(seen) > 10 and rows_of(seen, list(seen.columns)) == rows_of(whole, list(seen.columns))


def test_equal_times(spark):
    """Rows made up so that a stay ends, and a lab is charted, at the very moment of an admission or a dose."""
    t = [dt.datetime(2150, 1, d) for d in range(1, 9)]
    adm = spark.createDataFrame(
        [(1, 10, t[0], t[2]), (1, 11, t[2], t[3]), (1, 12, t[4], t[3]), (1, 13, t[5], t[6])],
        "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz")
    none = spark.createDataFrame([], "hadm_id long")
    labs = spark.createDataFrame(
        [(1, 1, 50912, t[2], 1.0), (2, 1, 50912, t[2], 2.0), (3, 1, 50912, t[4], 3.0)],
        "labevent_id long, subject_id long, itemid long, charttime timestamp_ntz, valuenum double")
    got = {r["hadm_id"]: (r["prior_admissions"], r["days_since_discharge"], r["last_creatinine"])
           for r in history.admission_history(adm, none, none, none, labs).collect()}
    assert got == {10: (0, None, None), 11: (0, None, None), 12: (2, 1.0, 2.0), 13: (3, 2.0, 3.0)}

    rx = spark.createDataFrame([(10, " a\u00a0", t[2]), (10, "A", t[3]), (10, "b", t[4]), (10, "c", t[0])], "hadm_id long, drug string, starttime timestamp_ntz")
    key = labs.withColumn("hadm_id", F.lit(10).cast("long")).withColumn("lab_name", F.lit("Creatinine"))
    changes = history.lab_change_after_drug(rx, key).collect()
    assert [tuple(r) for r in changes] == [("A", "Creatinine", 1, 2.0, 3.0, 1)]
