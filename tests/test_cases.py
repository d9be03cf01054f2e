"""Case-seriousness steps and share-score metrics against reference SQL, plus known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medsafe.functions.ages import age_in_years
from medsafe.operators import metrics as M
from medsafe.operators.sampling import stratified_split
from medsafe.plans import audit, cases
from medsafe.plans import cases_sql as sql
from tests.compare import assert_same

CASES = [
    (cases.serious_case_labels, sql.SERIOUS_CASE_LABELS_SQL),
    (cases.case_onset_age_years, sql.CASE_ONSET_AGE_YEARS_SQL),
    (cases.report_drug_counts_report, sql.REPORT_DRUG_COUNTS_SQL),
    (cases.report_reaction_counts_report, sql.REPORT_REACTION_COUNTS_SQL),
    (cases.seriousness_dataset, sql.SERIOUSNESS_DATASET_SQL),
    (audit.case_mode_imputation, sql.CASE_MODE_IMPUTATION_SQL),
    (audit.case_numeric_imputation, sql.CASE_NUMERIC_IMPUTATION_SQL),
    (audit.case_class_weights, sql.CLASS_WEIGHTS_SQL),
    (audit.confusion_matrix, sql.CONFUSION_MATRIX_SQL),
    (audit.threshold_metrics, sql.THRESHOLD_METRICS_SQL),
    (audit.roc_curve, sql.ROC_CURVE_SQL),
    (audit.roc_auc, sql.ROC_AUC_SQL),
    (audit.pr_curve, sql.PR_CURVE_SQL),
    (audit.average_precision, sql.AVERAGE_PRECISION_SQL),
    (audit.log_loss, sql.LOG_LOSS_SQL),
    (audit.calibration_curve, sql.CALIBRATION_CURVE_SQL),
    (audit.best_threshold, sql.BEST_THRESHOLD_SQL),
]


@pytest.mark.parametrize("query,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, query, oracle):
    folder, duck = dataset
    assert_same(query(spark, folder), duck.sql(oracle), tol=1e-9)


def test_onset_ages(spark):
    texts = ["18 Month", "26 weeks", "1 year 6 months", "3 Decade", "unknown", None, " 45 Year ", "2.5 days"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["y"] for r in df.select(age_in_years("t").alias("y")).collect()]
    assert got[:6] == [1.5, 0.5, pytest.approx(1 / 12), 3.0, None, None]
    assert got[6] == 45.0 and got[7] == pytest.approx(2.5 / 365)


def test_suspect_role_count(spark):
    drugs = spark.createDataFrame([("r1", "A", "Suspect"), ("r1", "B", "Not suspect"), ("r1", None, None)],
                                  "safety_report_id string, drug_name string, drug_role string")
    r = cases.report_drug_counts(drugs).first()
    assert (r["drug_total_count"], r["drug_unique_whodrug"], r["suspect_drug_count"]) == (3, 2, 2)


def _scored_from_confusion(spark, tp, fp, fn, tn):
    rows = [(1, 0.9)] * tp + [(0, 0.9)] * fp + [(1, 0.1)] * fn + [(0, 0.1)] * tn
    return spark.createDataFrame(rows, "label int, score double")


@pytest.mark.parametrize("counts,expected", [
    ((60, 4, 1, 5), {"accuracy": 0.9286, "precision": 0.9375, "recall": 0.9836, "f1": 0.9600, "balanced_accuracy": 0.7696, "mcc": 0.6447}),
    ((12, 2, 0, 0), {"accuracy": 0.8571, "f1": 0.9231, "balanced_accuracy": 0.5, "mcc": 0.0}),
    ((14, 2, 0, 0), {"accuracy": 0.8750, "f1": 0.9333, "balanced_accuracy": 0.5, "mcc": 0.0}),
    ((10, 0, 4, 1), {"accuracy": 0.7333, "precision": 1.0, "recall": 0.7143, "f1": 0.8333}),
])
def test_recorded_metrics_reproduce(spark, counts, expected):
    r = M.with_threshold_metrics(M.confusion(_scored_from_confusion(spark, *counts), 0.5)).first()
    for k, v in expected.items():
        assert r[k] == pytest.approx(v, abs=5e-5)


def test_classification_report_known_answer(spark):
    rep = {r["class_name"]: r for r in M.classification_report(_scored_from_confusion(spark, 6, 0, 2, 69)).collect()}
    assert rep["1"]["f1"] == pytest.approx(0.857, abs=5e-4)
    assert rep["0"]["f1"] == pytest.approx(0.986, abs=5e-4)
    assert rep["weighted avg"]["f1"] == pytest.approx(0.972, abs=5e-4)


def test_calibration_bins_use_double_edges(spark):
    df = spark.createDataFrame([(s,) for s in [0.0, 0.1, 0.3, 0.6, 0.7, 0.9, 1.0]], "score double")
    got = [r["b"] for r in df.select(M.calibration_bins(F.col("score")).alias("b")).collect()]
    assert got == [0, 1, 2, 5, 6, 9, 9]


def test_gaps_and_verdict_known_answer(spark):
    rows = [("train", 0.9836, 0.9286, 0.9375, 0.9836, 0.9600, 0.7696, 0.6447),
            ("test", 0.5714, 0.8750, 0.8750, 1.0, 0.9333, 0.5, 0.0)]
    df = spark.createDataFrame(rows, "split string, auc double, accuracy double, precision double, recall double, f1 double, balanced_accuracy double, mcc double")
    gaps = {r["metric"]: r for r in M.generalization_gaps(df).collect()}
    assert gaps["auc"]["gap_pct"] == pytest.approx(41.9, abs=0.05) and gaps["auc"]["severity"] == "severe"
    assert gaps["balanced_accuracy"]["severity"] == "severe" and gaps["mcc"]["severity"] == "severe"
    assert all(gaps[m]["severity"] == "good" for m in ["accuracy", "precision", "recall", "f1"])
    assert M.overfitting_verdict(M.generalization_gaps(df)).first()["verdict"] == "severe"


def test_auc_ties_count_half_and_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1)], "label int, score double")
    assert M.roc_auc(df).first()["auc"] == pytest.approx(0.875)
    one = spark.createDataFrame([(1, 0.5), (1, 0.2)], "label int, score double")
    assert M.roc_auc(one).first()["auc"] is None


def test_stratified_split_counts_and_partition_independence(spark):
    rows = [(f"k{i}", int(i % 3 == 0)) for i in range(101)]
    df = spark.createDataFrame(rows, "key string, y int")
    fr = [("train", 0.70), ("validation", 0.15), ("test", 0.15)]
    a = stratified_split(df, "key", "y", fr, 42)
    counts = {(r["y"], r["split"]): r["count"] for r in a.groupBy("y", "split").count().collect()}
    n1, n0 = 34, 67
    assert counts[(1, "train")] == round(n1 * 0.7 + 1e-9) and counts[(0, "train")] == int(n0 * 0.7 + 0.5)
    assert counts[(1, "train")] + counts[(1, "validation")] == int(n1 * 0.85 + 0.5)
    b = stratified_split(df.repartition(5), "key", "y", fr, 42)
    assert sorted(a.collect()) == sorted(b.collect())
