"""Evaluation reports over a scored case table, and the audit of a fitted model.

The model-free scored set is the case-seriousness dataset with the share of a
report's reactions marked serious as its score; the same operators audit the
risk model's scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medsafe.functions.risk import age_group, risk_category, risk_color, risk_message
from medsafe.operators import metrics as M
from medsafe.operators.quantiles import column_medians
from medsafe.operators.sampling import class_weights, column_modes, stratified_split
from medsafe.plans.cases import CATEGORICAL, LABEL, NUMERIC, CaseTables

MIN_GROUP = 10


def _scored(spark, base):
    return CaseTables(spark, base).scored()


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return M.confusion(_scored(spark, base), 0.5)


def threshold_metrics(spark: SparkSession, base: str) -> DataFrame:
    return M.with_threshold_metrics(M.confusion(_scored(spark, base), 0.5)).select(
        "accuracy", "precision", "recall", "f1", "balanced_accuracy", "mcc"
    )


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return M.roc_curve(_scored(spark, base))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return M.roc_auc(_scored(spark, base))


def pr_curve(spark: SparkSession, base: str) -> DataFrame:
    return M.pr_curve(_scored(spark, base))


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return M.average_precision(_scored(spark, base))


def validation_rows(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("split") == "validation")


def best_threshold(spark: SparkSession, base: str) -> DataFrame:
    return M.best_threshold(validation_rows(_scored(spark, base)))


def log_loss(spark: SparkSession, base: str) -> DataFrame:
    return M.log_loss(_scored(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return M.classification_report(_scored(spark, base), 0.5)


def evaluation_summary(spark: SparkSession, base: str) -> DataFrame:
    return M.evaluation_summary(_scored(spark, base))


def fairness_audit(scored: DataFrame, dimensions: dict[str, F.Column], min_n: int = MIN_GROUP,
                   label: str = "label", score: str = "score") -> DataFrame:
    """Evaluation summary overall and per value of each dimension, with auc_gap to overall.

    Rows are exploded into (dimension, group_value) once, so every group is
    scored in the same grouped aggregates; groups under ``min_n`` rows are
    dropped, the overall row never is.
    """
    dims = [F.struct(F.lit("overall").alias("d"), F.lit("all").alias("g"))]
    dims += [F.struct(F.lit(k).alias("d"), v.cast("string").alias("g")) for k, v in dimensions.items()]
    long = scored.select(label, score, F.explode(F.array(*dims)).alias("_dg")).select(
        label, score, F.col("_dg.d").alias("dimension"), F.col("_dg.g").alias("group_value")
    ).where(F.col("group_value").isNotNull())
    s = M.evaluation_summary(long, ["dimension", "group_value"], 0.5, label, score)
    s = s.where((F.col("n_samples") >= min_n) | (F.col("dimension") == "overall"))
    overall = s.where(F.col("dimension") == "overall").select(F.col("auc").alias("_oa"))
    return s.crossJoin(F.broadcast(overall)).select(  # the single overall row
        "dimension", "group_value", "n_samples", "auc", "accuracy", "precision", "recall", "f1", "positive_rate",
        (F.col("auc") - F.col("_oa")).alias("auc_gap"),
    )


def case_fairness_audit(spark: SparkSession, base: str) -> DataFrame:
    sc = _scored(spark, base)
    return fairness_audit(sc, {"sex": F.col("sex"), "age_group": age_group("age_onset_years")})


def calibration_curve(spark: SparkSession, base: str) -> DataFrame:
    return M.calibration_curve(_scored(spark, base), 10)


def tuned_threshold(scored: DataFrame) -> float:
    r = M.best_threshold(validation_rows(scored)).collect()[0]
    return float(r["threshold"])


def evaluate_splits(spark: SparkSession, base: str) -> DataFrame:
    sc = _scored(spark, base).where(F.col("split").isNotNull())
    return M.evaluate_splits(sc, tuned_threshold(sc))


def generalization_gaps(spark: SparkSession, base: str) -> DataFrame:
    return M.generalization_gaps(evaluate_splits(spark, base))


def overfitting_verdict(spark: SparkSession, base: str) -> DataFrame:
    return M.overfitting_verdict(generalization_gaps(spark, base))


def risk_bands(scored: DataFrame, key: str, score: str = "score") -> DataFrame:
    cat = risk_category(score)
    return scored.select(key, F.col(score).alias("score"), cat.alias("risk_category")).select(
        key, "score", "risk_category", risk_color("risk_category").alias("risk_color"), risk_message("risk_category").alias("message")
    )


def risk_band_assignment(spark: SparkSession, base: str) -> DataFrame:
    return risk_bands(_scored(spark, base), "safety_report_id")


# ---------------------------------------------------------------- training-set preparation

SERIOUSNESS_SPLITS = [("train", 0.8), ("validation", 0.2)]
RISK_SPLITS = [("train", 0.70), ("validation", 0.15), ("test", 0.15)]


def case_stratified_split(spark: SparkSession, base: str) -> DataFrame:
    ds = CaseTables(spark, base).dataset()
    return stratified_split(ds, "safety_report_id", LABEL, SERIOUSNESS_SPLITS, 42).select("safety_report_id", LABEL, "split")


def case_class_weights(spark: SparkSession, base: str) -> DataFrame:
    return class_weights(CaseTables(spark, base).dataset(), LABEL)


def case_mode_imputation(spark: SparkSession, base: str) -> DataFrame:
    ds = CaseTables(spark, base).dataset()
    modes = column_modes(ds, CATEGORICAL)
    return ds.select(
        "safety_report_id",
        *[(F.coalesce(F.col(c), F.lit(modes[c])) if modes[c] is not None else F.col(c)).alias(c) for c in CATEGORICAL],
    )


def case_numeric_imputation(spark: SparkSession, base: str) -> DataFrame:
    ds = CaseTables(spark, base).dataset()
    med = column_medians(ds, NUMERIC)
    return ds.select(
        "safety_report_id",
        *[(F.coalesce(F.col(c).cast("double"), F.lit(med[c])) if med[c] is not None else F.col(c).cast("double")).alias(c) for c in NUMERIC],
    )




def minority_oversampling(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """The case dataset's six count features grown to class parity by SMOTE."""
    from medsafe.operators.oversampling import smote
    from medsafe.plans.cases import COUNTS

    ds = CaseTables(spark, base).dataset()
    return smote(ds, "safety_report_id", COUNTS, LABEL, k, seed)
