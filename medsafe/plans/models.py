"""Risk and seriousness models on Spark ML, with bundles that reload for scoring.

Risk model: boosted trees (``GBTClassifier``) over the patient feature matrix,
split 70/15/15 by label, class-weighted, early-stopped on the validation split
and thresholded at the F1-best validation score. Seriousness model: a
class-balanced random forest over the case dataset, split 80/20, with median,
mode and one-hot encodings fitted on the training split only.

A bundle is a folder: the fitted ``PipelineModel``, the boosted trees on their
own (for attributions), the background rows that explanations compare with, the fill
values, and a one-line JSON metadata record
(feature names and count, metrics, threshold, model type, training date).
Everything is written with Spark, so the folder may live on any shared
file system.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from medsafe.operators import metrics as M
from medsafe.operators.quantiles import column_medians
from medsafe.operators.sampling import class_weights, column_modes, stratified_split
from medsafe.plans import cases, features
from medsafe.session import checkpoint_root, input_fingerprint, materialize

RISK_SPLITS = [("train", 0.70), ("validation", 0.15), ("test", 0.15)]
SERIOUSNESS_SPLITS = [("train", 0.8), ("validation", 0.2)]
# Boosted-tree settings: rounds, learning rate, depth, row and column sampling, seed.
RISK_PARAMS = {"rounds": 400, "step": 0.05, "depth": 6, "row_sample": 0.8, "col_sample": 0.8, "seed": 42}
# Forest settings; Spark's deepest allowed tree stands in for "unlimited depth".
FOREST_PARAMS = {"trees": 300, "depth": 30, "seed": 42}
RISK_KEY, RISK_LABEL = "subject_id", "ADR_flag"
#: Rows that keep one core busy while trees are fitted, and the most that one task holds.
CORE_ROWS, TASK_ROWS = 2_000, 500_000
#: Rows that take a boosting round as long as one more task does.
ROUND_ROWS = 6_500
#: What a stored bundle holds; bundles with other parts are fitted anew.
BUNDLE_PARTS = ["model", "trees", "background", "meta"]


# ---------------------------------------------------------------- bundle I/O


def write_json(spark: SparkSession, obj: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(obj, sort_keys=True, default=str),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


class Bundle:
    """A fitted model with its fill values and metadata, saved under one folder."""

    def __init__(self, pipeline: PipelineModel, meta: dict, path: str | None = None, background: DataFrame | None = None):
        self.pipeline, self.meta, self.path, self.background = pipeline, meta, path, background

    @property
    def features(self) -> list[str]:
        return self.meta["feature_names"]

    def save(self, spark: SparkSession, path: str) -> "Bundle":
        self.pipeline.write().overwrite().save(f"{path}/model")
        trees = [s for s in self.pipeline.stages if isinstance(s, GBTClassificationModel)]
        if trees:
            trees[0].write().overwrite().save(f"{path}/trees")
        if self.background is not None:
            self.background.write.mode("overwrite").parquet(f"{path}/background")
            self.background = spark.read.parquet(f"{path}/background")
        write_json(spark, self.meta | {"has_background": self.background is not None}, f"{path}/meta")
        self.path = path
        return self

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Bundle":
        meta = read_json(spark, f"{path}/meta")  # written last, so a half-saved bundle counts as missing
        background = spark.read.parquet(f"{path}/background") if meta.get("has_background") else None
        return Bundle(PipelineModel.load(f"{path}/model"), meta, path, background)


def _prepare(df: DataFrame, meta: dict) -> DataFrame:
    """Apply the stored fill values (numeric medians, category modes)."""
    out = df
    for c, v in meta.get("numeric_fill", {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(v) if v is not None else F.lit(0.0)))
    for c, v in meta.get("category_fill", {}).items():
        if v is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def score(bundle: Bundle, df: DataFrame, threshold: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """Positive-class probability and ``prediction = score >= threshold``; no action on ``df``."""
    keep = keep or []
    out = bundle.pipeline.transform(_prepare(df, bundle.meta))
    s = vector_to_array("probability")[1]
    return out.select(*keep, s.alias("score"), F.when(s >= F.lit(threshold), 1).otherwise(0).cast("int").alias("prediction"))


def log_odds(bundle: Bundle, df: DataFrame, keep: list[str]) -> DataFrame:
    """The boosted model's output in log-odds, exact where the probability is close to 0 or 1."""
    out = bundle.pipeline.transform(_prepare(df, bundle.meta))
    return out.select(*keep, (2 * vector_to_array("rawPrediction")[1]).alias("log_odds"))


# ---------------------------------------------------------------- risk model


def risk_training_frame(matrix: DataFrame) -> DataFrame:
    """Patient features with a stratified 70/15/15 split on the rule label."""
    return stratified_split(matrix, RISK_KEY, RISK_LABEL, RISK_SPLITS, 42)


def _weight_column(df: DataFrame, label: str, weights: DataFrame | None) -> DataFrame:
    if weights is None:
        return df.withColumn("_w", F.lit(1.0))
    w = weights.select(label, F.col("weight").alias("_w"))
    # One row per class, built on the driver from the collected class counts.
    return df.join(F.broadcast(w), label, "left").withColumn("_w", F.coalesce("_w", F.lit(1.0)))


def best_round(losses: list[float], patience: int = 50) -> int:
    """Rounds to keep: the best validation loss, stopping once ``patience`` rounds bring no gain."""
    best, best_i = float("inf"), 0
    for i, loss in enumerate(losses):
        if loss < best:
            best, best_i = loss, i
        elif i - best_i >= patience:
            break
    return best_i + 1


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model as it was after its first ``rounds`` trees; boosting never changes earlier trees."""
    context = SparkSession.active().sparkContext
    jvm, new_array = context._jvm, context._gateway.new_array
    trees = new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = new_array(jvm.double, rounds)
    fitted = model._java_obj.trees()
    for i in range(rounds):
        trees[i], weights[i] = fitted[i], float(model.treeWeights[i])
    cut = jvm.org.apache.spark.ml.classification.GBTClassificationModel(model.uid, trees, weights, model.numFeatures, model.numClasses)
    return model._copyValues(GBTClassificationModel(cut))


def _fitting_rows(df: DataFrame, feats: list[str], meta: dict, weights: DataFrame | None) -> DataFrame:
    filled = _prepare(df.select(*feats, RISK_LABEL), meta)
    return _weight_column(filled, RISK_LABEL, weights).withColumn("_label", F.col(RISK_LABEL).cast("double"))


def spread_for_fit(rows: DataFrame) -> DataFrame:
    """``rows``, stored and dealt to all cores: fitting trees passes over them thousands of times, and a score takes hundreds of trees.

    A few bytes a row leave them in a few tasks otherwise. Their values alone set their places, so
    a rerun draws the same samples.
    """
    rows = materialize(rows)
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(cores, n // CORE_ROWS), math.ceil(n / TASK_ROWS))
    return rows if tasks <= rows.rdd.getNumPartitions() else _dealt(rows, tasks)


def spread_for_rounds(rows: DataFrame) -> DataFrame:
    """``rows``, stored and dealt to as many tasks as take them through a boosting round soonest.

    A round grows one small tree in a dozen short stages, so each task costs time of its own. With
    more tasks that cost grows as the rows of each task shrink: the best number goes by the square root.
    """
    rows = materialize(rows)
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return _dealt(rows, max(1, min(cores, round(math.sqrt(n / ROUND_ROWS))), math.ceil(n / TASK_ROWS)))


def _dealt(rows: DataFrame, tasks: int) -> DataFrame:
    return materialize(rows.repartition(tasks, *rows.columns).sortWithinPartitions(*rows.columns))


def fit_risk_model(split: DataFrame, feats: list[str], params: dict = RISK_PARAMS, weight: bool = True,
                   train_rows: DataFrame | None = None, patience: int | None = 50) -> Bundle:
    """Fit boosted trees on train (or ``train_rows``), early-stopped on the validation split unless ``patience`` is None.

    Spark's GBT is first-order and samples columns per node.
    """
    train = train_rows if train_rows is not None else split.where(F.col("split") == "train")
    meta = {"numeric_fill": column_medians(split.where(F.col("split") == "train"), feats)}
    fit_rows = spread_for_rounds(_fitting_rows(train, feats, meta, class_weights(train, RISK_LABEL) if weight else None))
    gbt = GBTClassifier(
        featuresCol="features", labelCol="_label", weightCol="_w", maxIter=params["rounds"],
        stepSize=params["step"], maxDepth=params["depth"], subsamplingRate=params["row_sample"],
        featureSubsetStrategy=str(params["col_sample"]), seed=params["seed"], lossType="logistic",
    )
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep"), gbt]).fit(fit_rows)
    meta.update({
        "model_type": "gradient_boosted_trees",
        "feature_names": feats,
        "n_features": len(feats),
        "params": params,
        "class_weighted": weight,
        "n_trees": pipeline.stages[-1].getNumTrees,
        "early_stopping_patience": None,
        "trained_at": _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"),
    })
    bundle = Bundle(pipeline, meta)
    return bundle if patience is None else stopped_early(bundle, split, train, patience)


def stopped_early(bundle: Bundle, split: DataFrame, train: DataFrame, patience: int) -> Bundle:
    """The model without the trees that came after its best round on the validation split.

    The validation log loss after every round gives the round after which ``patience``
    further ones brought no gain. ``train`` holds the rows of the fit, which set the class weights.
    """
    model, kept = bundle.pipeline.stages[-1], bundle.meta["n_trees"]
    val = split.where(F.col("split") == "validation")
    if not val.isEmpty():
        weights = class_weights(train, RISK_LABEL) if bundle.meta["class_weighted"] else None
        rows = _fitting_rows(val, bundle.features, bundle.meta, weights)
        kept = best_round(list(model.evaluateEachIteration(bundle.pipeline.stages[0].transform(rows))), patience)
    pipeline = PipelineModel([*bundle.pipeline.stages[:-1], first_rounds(model, kept)])
    return Bundle(pipeline, bundle.meta | {"n_trees": kept, "early_stopping_patience": patience})


def split_report(scored: DataFrame, threshold: float) -> DataFrame:
    """Per split: n_samples, positives, threshold and the model metrics at it."""
    ev = M.evaluate_splits(scored, threshold)
    return ev.select("split", "n_samples", "positives", "threshold", "auc", "accuracy", "precision", "recall",
                     "f1", "average_precision", "log_loss")


class RiskModel:
    """Fit (or reuse) the risk model of one base folder and expose its outputs."""

    def __init__(self, spark: SparkSession, base: str, params: dict = RISK_PARAMS, weight: bool = True,
                 oversample: bool = False, patience: int | None = 50):
        self.spark, self.base, self.params = spark, base, params
        self.weight, self.oversample, self.patience = weight, oversample, patience
        self.tables = features.PatientTables(spark, base)
        self._bundle: Bundle | None = None
        self._split: DataFrame | None = None

    def key(self) -> str:
        settings = [self.params, self.weight, self.oversample, self.patience, BUNDLE_PARTS]
        text = json.dumps([self.base, input_fingerprint(self.spark, self.base), *settings], sort_keys=True)
        return hashlib.sha1(text.encode()).hexdigest()[:16]

    def path(self) -> str:
        return f"{checkpoint_root(self.spark)}/medsafe/risk-models/{self.key()}"

    def split(self) -> DataFrame:
        if self._split is None:
            self._split = spread_for_fit(risk_training_frame(features.feature_matrix(self.tables.merged())))
        return self._split

    def feature_names(self) -> list[str]:
        return [c for c in self.split().columns if c not in (RISK_KEY, RISK_LABEL, "split")]

    def train_rows_fitted(self) -> DataFrame:
        train = self.split().where(F.col("split") == "train")
        if not self.oversample:
            return train
        from medsafe.operators.oversampling import smote

        feats = self.feature_names()
        filled = _prepare(train, {"numeric_fill": column_medians(train, feats)})
        return smote(filled, RISK_KEY, feats, RISK_LABEL, k=5, seed=42).drop("synthetic")

    def bundle(self) -> Bundle:
        if self._bundle is None:
            try:
                self._bundle = Bundle.load(self.spark, self.path())
            except AnalysisException:  # not saved yet
                b = self._fitted()
                b.background = features.background_sample(self.split(), RISK_KEY).select(RISK_KEY, *b.features)
                sc = self.scored_with(b, 0.5)
                b.meta["threshold"] = float(M.best_threshold(sc.where(F.col("split") == "validation")).first()["threshold"])
                b.meta["metrics"] = [r.asDict() for r in split_report(sc, b.meta["threshold"]).collect()]
                self._bundle = b.save(self.spark, self.path())
        return self._bundle

    def _fitted(self) -> Bundle:
        """The model with all its rounds, or that one cut to its best round, so both take a single fit."""
        if self.patience is None:
            rows = self.train_rows_fitted() if self.oversample else None
            return fit_risk_model(self.split(), self.feature_names(), self.params, self.weight, rows, None)
        whole = RiskModel(self.spark, self.base, self.params, self.weight, self.oversample, None)
        whole.tables, whole._split = self.tables, self.split()
        return stopped_early(whole.bundle(), self.split(), self.train_rows_fitted(), self.patience)

    def scored_with(self, b: Bundle, threshold: float) -> DataFrame:
        """Every patient's split, label and score, stored: metrics pass over them many times, and each score takes all trees."""
        sc = score(b, self.split(), threshold, [RISK_KEY, RISK_LABEL, "split"])
        return materialize(sc.withColumnRenamed(RISK_LABEL, "label"))

    def scored(self, threshold: float | None = None) -> DataFrame:
        b = self.bundle()
        return self.scored_with(b, b.meta["threshold"] if threshold is None else threshold)

    def metrics(self) -> DataFrame:
        b = self.bundle()
        return split_report(self.scored(), b.meta["threshold"])


def feature_importance(bundle: Bundle, k: int | None = 20) -> list[tuple[int, str, float]]:
    """The model's own importances (normalised to sum 1), highest first, ties by name."""
    model = bundle.pipeline.stages[-1]
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    pairs = sorted(zip(bundle.features, (float(v) / total for v in imp)), key=lambda x: (-x[1], x[0]))
    pairs = pairs if k is None else pairs[:k]
    return [(i + 1, f, v) for i, (f, v) in enumerate(pairs)]


# ---------------------------------------------------------------- seriousness model


def category_encoders() -> list:
    """Stages that turn each category column into indicators; a value unseen in training gives all zeros.

    The indexers give unseen values a number of their own, after all others, and the encoder drops the last.
    """
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep", stringOrderType="alphabetAsc")
           for c in cases.CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}__idx" for c in cases.CATEGORICAL],
                        outputCols=[f"{c}__oh" for c in cases.CATEGORICAL], dropLast=True, handleInvalid="error")
    return [*idx, ohe]


def one_hot_categories(split: DataFrame) -> DataFrame:
    """``split`` with mode-filled categories and their indicators, both fitted on its train rows."""
    train = split.where(F.col("split") == "train")
    meta = {"category_fill": column_modes(train, cases.CATEGORICAL)}
    filled = _prepare(split, meta).fillna("__missing__", subset=cases.CATEGORICAL)
    return Pipeline(stages=category_encoders()).fit(filled.where(F.col("split") == "train")).transform(filled)


def fit_seriousness_model(train: DataFrame, params: dict = FOREST_PARAMS) -> Bundle:
    """Median/mode fills, one-hot categories and a class-balanced forest, all fitted on train."""
    num_fill = column_medians(train, cases.NUMERIC)
    cat_fill = column_modes(train, cases.CATEGORICAL)
    meta = {"numeric_fill": num_fill, "category_fill": cat_fill}
    rows = _prepare(train, meta)
    rows = _weight_column(rows, cases.LABEL, class_weights(train, cases.LABEL)).withColumn(
        "_label", F.col(cases.LABEL).cast("double")
    )
    # Categories still null after the mode fill (an all-null column) become their own value.
    rows = rows.fillna("__missing__", subset=cases.CATEGORICAL)
    va = VectorAssembler(inputCols=[f"{c}__oh" for c in cases.CATEGORICAL] + cases.NUMERIC, outputCol="features",
                         handleInvalid="keep")
    rf = RandomForestClassifier(featuresCol="features", labelCol="_label", weightCol="_w", numTrees=params["trees"],
                                maxDepth=params["depth"], seed=params["seed"], featureSubsetStrategy="sqrt", cacheNodeIds=True)
    pipeline = Pipeline(stages=[*category_encoders(), va, rf]).fit(spread_for_fit(rows))
    meta.update({
        "model_type": "random_forest",
        "feature_names": cases.CATEGORICAL + cases.NUMERIC,
        "n_features": len(cases.CATEGORICAL) + len(cases.NUMERIC),
        "params": params,
        "trained_at": _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"),
    })
    return Bundle(pipeline, meta)


def score_cases(bundle: Bundle, df: DataFrame, threshold: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    prepared = _prepare(df, bundle.meta).fillna("__missing__", subset=cases.CATEGORICAL)
    out = bundle.pipeline.transform(prepared)
    s = vector_to_array("probability")[1]
    return out.select(*(keep or []), s.alias("score"), F.when(s >= F.lit(threshold), 1).otherwise(0).cast("int").alias("prediction"))


class SeriousnessModel:
    def __init__(self, spark: SparkSession, base: str, params: dict = FOREST_PARAMS):
        self.spark, self.base, self.params = spark, base, params
        self._bundle: Bundle | None = None
        self._split: DataFrame | None = None

    def path(self) -> str:
        key = hashlib.sha1(json.dumps([self.base, input_fingerprint(self.spark, self.base), self.params]).encode()).hexdigest()[:16]
        return f"{checkpoint_root(self.spark)}/medsafe/seriousness-models/{key}"

    def split(self) -> DataFrame:
        if self._split is None:
            ds = cases.CaseTables(self.spark, self.base).dataset()
            self._split = materialize(stratified_split(ds, "safety_report_id", cases.LABEL, SERIOUSNESS_SPLITS, 42))
        return self._split

    def bundle(self) -> Bundle:
        if self._bundle is None:
            try:
                self._bundle = Bundle.load(self.spark, self.path())
            except AnalysisException:  # not saved yet
                b = fit_seriousness_model(self.split().where(F.col("split") == "train"), self.params)
                rep = self.validation_report(b)
                b.meta["metrics"] = [r.asDict() for r in rep.collect()]
                self._bundle = b.save(self.spark, self.path())
        return self._bundle

    def scored(self, b: Bundle | None = None) -> DataFrame:
        b = b or self.bundle()
        sc = score_cases(b, self.split(), 0.5, ["safety_report_id", cases.LABEL, "split"])
        return sc.withColumnRenamed(cases.LABEL, "label")

    def validation_report(self, b: Bundle | None = None) -> DataFrame:
        val = self.scored(b).where(F.col("split") == "validation")
        rep = M.classification_report(val, 0.5).where(F.col("class_name") != "accuracy")
        auc = M.roc_auc(val).select("auc")
        return rep.crossJoin(auc).select("class_name", "precision", "recall", "f1", "support", "auc")
