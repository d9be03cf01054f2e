"""Risk-model reports: training job, scoring, importances, attributions and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medsafe.functions.risk import age_group
from medsafe.operators import metrics as M
from medsafe.plans import explain
from medsafe.plans.audit import fairness_audit
from medsafe.plans.models import RISK_KEY, Bundle, RiskModel, SeriousnessModel, feature_importance, log_odds, score, score_cases
from medsafe.session import materialize, work_path
from medsafe.sources.tables import load, require_inputs


TRAINING_INPUTS = ["patients", "admissions", "diagnoses_icd", "prescriptions", "labevents", "d_labitems", "icustays",
                   "ae_extract_lines"]


def risk_model_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Fit (or reuse) the risk model; write the metrics and importances next to the bundle."""
    rm = RiskModel(spark, base)
    b = rm.bundle()
    out = out_dir or work_path(spark, "risk_model")
    metrics = rm.metrics()
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    importance_table(spark, b).write.mode("overwrite").parquet(f"{out}/feature_importance")
    return spark.read.parquet(f"{out}/metrics")


def importance_table(spark: SparkSession, b: Bundle, k: int | None = 20) -> DataFrame:
    return spark.createDataFrame(feature_importance(b, k), "rank int, feature string, importance double")


def risk_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    return importance_table(spark, RiskModel(spark, base).bundle(), 20)


def risk_scoring(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    rm = RiskModel(spark, base)
    return score(rm.bundle(), rm.split(), threshold, [RISK_KEY])


def risk_model_job_fixed_rounds(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The risk model with all its rounds: one row per split with counts and metrics at the tuned threshold.

    Writes every patient's split, label and score, from which another engine can
    recompute the metrics, and saves the model with its settings and threshold.
    """
    rm = RiskModel(spark, base, patience=None)
    b = rm.bundle()
    out = out_dir or work_path(spark, "risk_model_fixed_rounds")
    b.save(spark, f"{out}/bundle")
    rm.scored().select(RISK_KEY, "split", "label", "score").write.mode("overwrite").parquet(f"{out}/scores")
    metrics = M.evaluate_splits(spark.read.parquet(f"{out}/scores"), b.meta["threshold"])
    return metrics.select(
        "split", F.lit(b.meta["n_trees"]).cast("int").alias("rounds"), "threshold", "n_samples", "positives", "tn", "fp", "fn", "tp",
        "accuracy", "precision", "recall", "f1", "auc", "average_precision", "log_loss")


def _arrays(spark, base):
    rm = RiskModel(spark, base)
    b = rm.bundle()
    return rm, b, explain.attribution_arrays(spark, b, rm.split(), RISK_KEY)


def background_attributions(spark: SparkSession, base: str) -> DataFrame:
    """Every patient's risk explained against the background patients saved with the model.

    A feature's attribution is its share of the difference between the patient's log-odds and the mean
    log-odds of the background (``base_value``), in which unknown features take a background patient's values.
    """
    rm = RiskModel(spark, base)
    b = Bundle.load(spark, rm.bundle().path)
    ids = [r[RISK_KEY] for r in b.background.select(RISK_KEY).collect()]  # a sample of bounded size
    arrays = explain.attribution_arrays(spark, b, rm.split(), RISK_KEY, b.background)
    # joined while each patient is still one row
    scored = arrays.join(log_odds(b, rm.split(), [RISK_KEY]), RISK_KEY)
    return explain.long_attributions(scored, b.features, RISK_KEY, ["log_odds"]).select(
        RISK_KEY, "feature", "attribution", "base_value", "log_odds", F.col(RISK_KEY).isin(ids).alias("in_background"))


def shapley_attributions(spark: SparkSession, base: str) -> DataFrame:
    rm, b, arr = _arrays(spark, base)
    return explain.long_attributions(arr, b.features, RISK_KEY)


def global_importance(spark: SparkSession, base: str) -> DataFrame:
    rm, b, arr = _arrays(spark, base)
    return explain.global_importance(explain.long_attributions(arr, b.features, RISK_KEY), b.features)


def top_contributors(spark: SparkSession, base: str) -> DataFrame:
    rm, b, arr = _arrays(spark, base)
    return explain.top_contributors_long(arr, b.features, RISK_KEY, 10)


def explain_predictions(spark: SparkSession, base: str) -> DataFrame:
    rm, b, arr = _arrays(spark, base)
    return explain.explain_rows(score(b, rm.split(), 0.5, [RISK_KEY]), arr, b.features, RISK_KEY, 10)


def balanced_training_run(spark: SparkSession, base: str, oversample: bool = False, weight: bool = True,
                          out_dir: str | None = None) -> DataFrame:
    """Train with oversampling and class weights switched on or off, then evaluate.

    The train metrics use the train rows before oversampling; validation and
    test rows are never oversampled.
    """
    require_inputs(spark, base, TRAINING_INPUTS)
    rm = RiskModel(spark, base, weight=weight, oversample=oversample)
    rm.bundle()
    fitted = rm.train_rows_fitted().count()
    out = out_dir or work_path(spark, "balanced_training")
    m = rm.metrics().withColumn("train_rows_fitted", F.lit(fitted).cast("bigint"))
    m.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics").select(
        "split", "n_samples", "positives", "train_rows_fitted", "threshold", "auc", "accuracy", "precision",
        "recall", "f1", "average_precision", "log_loss")


def model_bundle_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Score with the fitted bundle and with a freshly loaded copy; both scores per row."""
    rm = RiskModel(spark, base)
    b = rm.bundle()
    copy = work_path(spark, "bundle_copy")
    b.save(spark, copy)
    loaded = Bundle.load(spark, copy)
    a = score(b, rm.split(), 0.5, [RISK_KEY]).withColumnRenamed("score", "score_fitted").drop("prediction")
    c = score(loaded, rm.split(), 0.5, [RISK_KEY]).withColumnRenamed("score", "score_loaded").drop("prediction")
    meta = loaded.meta
    return a.join(c, RISK_KEY).select(
        RISK_KEY, "score_fitted", "score_loaded",
        F.lit(meta["model_type"]).alias("model_type"), F.lit(meta["n_features"]).alias("n_features"),
        F.lit(meta["trained_at"]).alias("trained_at"))


def model_audit_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Audit the risk model on its test split; write summary, fairness, calibration and verdict tables."""
    rm = RiskModel(spark, base)
    thr = rm.bundle().meta["threshold"]
    sc = rm.scored()
    demo = load(spark, base, "patients").select(RISK_KEY, "gender", "anchor_age")
    test = sc.where(F.col("split") == "test").join(demo, RISK_KEY, "left")
    out = out_dir or work_path(spark, "model_audit")
    fair = fairness_audit(test, {"sex": F.col("gender"), "age_group": age_group("anchor_age")})
    fair.write.mode("overwrite").parquet(f"{out}/fairness")
    M.calibration_curve(test).write.mode("overwrite").parquet(f"{out}/calibration")
    splits = M.evaluate_splits(sc, thr)
    splits.write.mode("overwrite").parquet(f"{out}/splits")
    gaps = M.generalization_gaps(spark.read.parquet(f"{out}/splits"))
    gaps.write.mode("overwrite").parquet(f"{out}/gaps")
    M.overfitting_verdict(spark.read.parquet(f"{out}/gaps")).write.mode("overwrite").parquet(f"{out}/verdict")
    return spark.read.parquet(f"{out}/fairness")


def risk_scoring_job(spark: SparkSession, base: str, as_of: str = "2024-01-01 00:00:00",
                     out_dir: str | None = None) -> DataFrame:
    """Score the cohort with the saved model, band, explain and export one report row per patient."""
    from medsafe.plans.scoring import export_risk_reports, risk_report_rows

    rm = RiskModel(spark, base)
    b = rm.bundle()
    scored = score(b, rm.split(), b.meta["threshold"], [RISK_KEY])
    drugs = rm.tables.exposure_mean().select(RISK_KEY, "num_drugs")  # the features hold filled-in counts
    arr = explain.attribution_arrays(spark, b, rm.split(), RISK_KEY)
    expl = explain.explain_rows(scored, arr, b.features, RISK_KEY, 10).select(RISK_KEY, "explanation")
    patients = load(spark, base, "patients")
    rows = risk_report_rows(patients, scored.select(RISK_KEY, "score").join(drugs, RISK_KEY, "left"), as_of).join(expl, RISK_KEY, "left")
    rows = materialize(rows)  # exported and returned, but scored and explained once
    out = out_dir or work_path(spark, "risk_reports")
    export_risk_reports(rows.drop("explanation"), out, "csv", as_of)
    return rows


def seriousness_model_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    sm = SeriousnessModel(spark, base)
    b = sm.bundle()
    out = out_dir or work_path(spark, "seriousness_model")
    rep = sm.validation_report(b)
    rep.write.mode("overwrite").parquet(f"{out}/classification_report")
    return spark.read.parquet(f"{out}/classification_report")


def seriousness_scoring(spark: SparkSession, base: str) -> DataFrame:
    sm = SeriousnessModel(spark, base)
    return score_cases(sm.bundle(), sm.split(), 0.5, ["safety_report_id"])


def case_one_hot_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Indicators per training category of each categorical feature (unseen: all zeros)."""
    from pyspark.ml.functions import vector_to_array

    from medsafe.plans.cases import CATEGORICAL
    from medsafe.plans.models import one_hot_categories

    enc = one_hot_categories(SeriousnessModel(spark, base).split())
    return enc.select("safety_report_id", "split", *[vector_to_array(f"{c}__oh").alias(f"{c}_onehot") for c in CATEGORICAL])


def prediction_summary_report(spark: SparkSession, base: str, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """One summary record per patient from the risk model's scores and attributions."""
    from medsafe.plans.scoring import prediction_summaries

    rm, b, arr = _arrays(spark, base)
    scored = score(b, rm.split(), b.meta["threshold"], [RISK_KEY])
    top = explain.top_contributors_arrays(arr, b.features, RISK_KEY, 10)
    patient = load(spark, base, "patients").select(RISK_KEY, F.col("anchor_age").alias("age"), "gender").join(
        rm.tables.exposure_mean().select(RISK_KEY, "num_drugs"), RISK_KEY, "left")
    return prediction_summaries(scored, top, patient, as_of, RISK_KEY)


def end_to_end_training_run(spark: SparkSession, base: str) -> DataFrame:
    """Build features, train, explain and audit in one run; one status row per step.

    A failure while building features or training stops the run (the error is
    raised); explanation and audit failures are recorded as warnings.
    """
    import time

    from medsafe.plans.features import patient_feature_job

    require_inputs(spark, base, TRAINING_INPUTS)
    steps = []

    def step(name, fn, fatal):
        t = time.time()
        try:
            n = fn().count()
            steps.append((name, "ok", f"{n} rows", time.time() - t))
        except Exception as e:  # the run's contract: later steps only warn
            if fatal:
                raise
            steps.append((name, "warning", str(e), time.time() - t))

    step("features", lambda: patient_feature_job(spark, base), True)
    step("train", lambda: risk_model_job(spark, base), True)
    step("explain", lambda: global_importance(spark, base), False)
    step("audit", lambda: model_audit_job(spark, base), False)
    return spark.createDataFrame(steps, "step string, status string, detail string, seconds double")
