"""Classification metrics of a scored table ``(label, score)``, optionally per group.

Curves and ranking metrics collapse the table to one row per distinct score
(and group) first, then take running counts in descending score order with
the bucketed running-total operator, so no window ever runs in one task.
Zero denominators give 0 for threshold metrics and null for rates of an
absent class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medsafe.operators.ranking import running_totals

EPS = 1e-15


def _div0(a: Column, b: Column) -> Column:
    """a / b as double, 0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _divnull(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def confusion(scored: DataFrame, threshold: float | Column = 0.5, by: list[str] | None = None,
              label: str = "label", score: str = "score") -> DataFrame:
    """tn, fp, fn, tp at ``score >= threshold``."""
    by = list(by or [])
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    pred = F.col(score) >= t
    y = F.col(label) == 1
    return scored.groupBy(*by).agg(
        F.count_if(~y & ~pred).alias("tn"),
        F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"),
        F.count_if(y & pred).alias("tp"),
    )


def with_threshold_metrics(conf: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, f1, balanced accuracy and MCC to confusion counts."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    rec1 = _divnull(tp, tp + fn)
    rec0 = _divnull(tn, tn + fp)
    present = F.when(rec1.isNotNull(), 1).otherwise(0) + F.when(rec0.isNotNull(), 1).otherwise(0)
    bal = _div0(F.coalesce(rec1, F.lit(0.0)) + F.coalesce(rec0, F.lit(0.0)), present)
    denom = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return conf.select(
        "*",
        _div0(tp + tn, n).alias("accuracy"),
        _div0(tp, tp + fp).alias("precision"),
        _div0(tp, tp + fn).alias("recall"),
        _div0(2 * tp, 2 * tp + fp + fn).alias("f1"),
        bal.alias("balanced_accuracy"),
        _div0(tp * tn - fp * fn, denom).alias("mcc"),
    )


def score_counts(scored: DataFrame, by: list[str] | None = None, label: str = "label", score: str = "score") -> DataFrame:
    """One row per (group, distinct score): positives and negatives at that score."""
    by = list(by or [])
    return scored.where(F.col(score).isNotNull()).groupBy(*by, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )


def cumulative(scored: DataFrame, by: list[str] | None = None, label: str = "label", score: str = "score") -> DataFrame:
    """Distinct scores with counts at or above each (cum_pos, cum_neg) and class totals P, Q."""
    by = list(by or [])
    counts = score_counts(scored, by, label, score)
    cum = running_totals(counts, [F.col("score").desc()], {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")}, by)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("Q"))
    # ``totals`` has one row per group: broadcast once its size is checked.
    return cum.join(totals, by) if by else cum.crossJoin(F.broadcast(totals))


def roc_curve(scored: DataFrame, by: list[str] | None = None, label: str = "label", score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus the origin row (threshold null)."""
    by = list(by or [])
    c = cumulative(scored, by, label, score)
    pts = c.select(*by, F.col("score").alias("threshold"),
                   _divnull(F.col("cum_neg"), F.col("Q")).alias("fpr"),
                   _divnull(F.col("cum_pos"), F.col("P")).alias("tpr"))
    groups = c.select(*by).distinct() if by else scored.sparkSession.range(1).select()
    origin = groups.select(*by, F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def roc_auc(scored: DataFrame, by: list[str] | None = None, label: str = "label", score: str = "score") -> DataFrame:
    """positives, negatives and the trapezoid AUC (ties count half); null for one class."""
    by = list(by or [])
    c = cumulative(scored, by, label, score)
    # neg at s times (positives above s + half the positives at s).
    area = F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / 2.0)
    agg = c.groupBy(*by).agg(F.sum(area).alias("_a"), F.first("P").alias("positives"), F.first("Q").alias("negatives"))
    return agg.select(*by, "positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_a") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"))


def pr_curve(scored: DataFrame, by: list[str] | None = None, label: str = "label", score: str = "score") -> DataFrame:
    """(threshold, precision, recall) at every distinct score, plus the end row (null, 1, 0)."""
    by = list(by or [])
    c = cumulative(scored, by, label, score)
    pts = c.select(*by, F.col("score").alias("threshold"),
                   (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).cast("double").alias("precision"),
                   _divnull(F.col("cum_pos"), F.col("P")).alias("recall"))
    groups = c.select(*by).distinct() if by else scored.sparkSession.range(1).select()
    end = groups.select(*by, F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def average_precision(scored: DataFrame, by: list[str] | None = None, label: str = "label", score: str = "score") -> DataFrame:
    """Sum over distinct scores (descending) of recall step times precision; null without positives."""
    by = list(by or [])
    c = cumulative(scored, by, label, score)
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = c.groupBy(*by).agg(F.sum(F.col("pos") * prec).alias("_s"), F.first("P").alias("_P"))
    return agg.select(*by, F.when(F.col("_P") > 0, F.col("_s") / F.col("_P")).alias("average_precision"))


def best_threshold(scored: DataFrame, by: list[str] | None = None, label: str = "label", score: str = "score",
                   fallback: float = 0.5) -> DataFrame:
    """The score maximising 2PR / (P + R + 1e-8), lowest score on ties; fallback without positives."""
    by = list(by or [])
    c = cumulative(scored, by, label, score)
    p = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    r = F.col("cum_pos") / F.col("P")
    f1 = 2 * p * r / (p + r + F.lit(1e-8))
    pts = c.where(F.col("P") > 0).select(*by, "score", p.alias("precision"), r.alias("recall"), f1.alias("f1"))
    best = pts.groupBy(*by).agg(F.min(F.struct((-F.col("f1")).alias("nf"), "score", "f1", "precision", "recall")).alias("b"))
    best = best.select(*by, F.col("b.score").alias("threshold"), F.col("b.f1").alias("f1"),
                       F.col("b.precision").alias("precision"), F.col("b.recall").alias("recall"))
    if by:
        groups = scored.select(*by).distinct()
        best = groups.join(best, by, "left")
    else:
        best = scored.sparkSession.range(1).select().crossJoin(best).unionByName(
            scored.sparkSession.range(1).select(
                F.lit(None).cast("double").alias("threshold"), F.lit(None).cast("double").alias("f1"),
                F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"))
        ).orderBy(F.col("threshold").isNull()).limit(1)
    return best.withColumn("threshold", F.coalesce("threshold", F.lit(fallback)))


def log_loss(scored: DataFrame, by: list[str] | None = None, label: str = "label", score: str = "score") -> DataFrame:
    by = list(by or [])
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(EPS)), F.lit(1.0 - EPS))
    y = F.col(label).cast("double")
    ll = -(y * F.log(p) + (1.0 - y) * F.log(1.0 - p))
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(ll).alias("log_loss"))


def classification_report(scored: DataFrame, threshold: float = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    """Per-class precision/recall/f1/support, accuracy, macro and weighted averages."""
    c = with_threshold_metrics(confusion(scored, threshold, None, label, score))
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    cls = c.select(
        F.struct(_div0(tn, tn + fn).alias("p"), _div0(tn, tn + fp).alias("r"),
                 _div0(2 * tn, 2 * tn + fn + fp).alias("f"), (F.col("tn") + F.col("fp")).alias("s")).alias("c0"),
        F.struct(_div0(tp, tp + fp).alias("p"), _div0(tp, tp + fn).alias("r"),
                 _div0(2 * tp, 2 * tp + fp + fn).alias("f"), (F.col("tp") + F.col("fn")).alias("s")).alias("c1"),
        "accuracy",
    )
    n = F.col("c0.s") + F.col("c1.s")

    def wavg(f):
        return _div0(F.col(f"c0.{f}") * F.col("c0.s") + F.col(f"c1.{f}") * F.col("c1.s"), n)

    def row(name, p, r, f, sup):
        return F.struct(F.lit(name).alias("class_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), sup.cast("bigint").alias("support"))

    nul = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("c0.p"), F.col("c0.r"), F.col("c0.f"), F.col("c0.s")),
        row("1", F.col("c1.p"), F.col("c1.r"), F.col("c1.f"), F.col("c1.s")),
        row("accuracy", nul, nul, F.col("accuracy"), n),
        row("macro avg", (F.col("c0.p") + F.col("c1.p")) / 2, (F.col("c0.r") + F.col("c1.r")) / 2,
            (F.col("c0.f") + F.col("c1.f")) / 2, n),
        row("weighted avg", wavg("p"), wavg("r"), wavg("f"), n),
    )
    return cls.select(F.inline(rows)).select(
        "class_name", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")
    )


def evaluation_summary(scored: DataFrame, by: list[str] | None = None, threshold: float = 0.5,
                       label: str = "label", score: str = "score") -> DataFrame:
    """auc, accuracy, precision, recall, f1, n_samples, positive_rate per group."""
    by = list(by or [])
    m = with_threshold_metrics(confusion(scored, threshold, by, label, score))
    base = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n_samples"), F.avg(F.col(label).cast("double")).alias("positive_rate"))
    auc = roc_auc(scored, by, label, score).select(*by, "auc")
    if by:
        out = base.join(m, by).join(auc, by, "left")
    else:
        out = base.crossJoin(m).crossJoin(auc)
    return out.select(*by, "auc", "accuracy", "precision", "recall", "f1", "n_samples", "positive_rate")


def calibration_bins(score: Column, bins: int = 10) -> Column:
    """The number of inner edges i * (1 / bins), in doubles, that are <= score."""
    edges = [i * (1.0 / bins) for i in range(1, bins)]
    b = F.lit(0)
    for e in edges:
        b = b + F.when(score >= F.lit(e), 1).otherwise(0)
    return b.cast("int")


def calibration_curve(scored: DataFrame, bins: int = 10, label: str = "label", score: str = "score") -> DataFrame:
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(calibration_bins(F.col(score).cast("double"), bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(score).cast("double")).alias("mean_score"),
             F.avg(F.col(label).cast("double")).alias("mean_label"))
    )


SPLIT_METRICS = ["auc", "accuracy", "precision", "recall", "f1", "balanced_accuracy", "mcc"]


def evaluate_splits(scored: DataFrame, threshold: float, split: str = "split", label: str = "label", score: str = "score") -> DataFrame:
    """Per split: counts, confusion, threshold metrics, AUC, average precision and log loss."""
    by = [split]
    base = scored.groupBy(split).agg(F.count(F.lit(1)).alias("n_samples"), F.count_if(F.col(label) == 1).alias("positives"))
    m = with_threshold_metrics(confusion(scored, threshold, by, label, score))
    auc = roc_auc(scored, by, label, score).select(split, "auc")
    ap = average_precision(scored, by, label, score)
    ll = log_loss(scored, by, label, score).select(split, "log_loss")
    out = base.join(m, by).join(auc, by, "left").join(ap, by, "left").join(ll, by, "left")
    return out.select(
        split, F.lit(float(threshold)).alias("threshold"), "n_samples", "positives", "tn", "fp", "fn", "tp",
        "accuracy", "precision", "recall", "f1", "balanced_accuracy", "mcc", "auc", "average_precision", "log_loss",
    )


def generalization_gaps(split_metrics: DataFrame, metrics: list[str] = SPLIT_METRICS, split: str = "split",
                        train: str = "train", test: str = "test") -> DataFrame:
    """Per metric: train, test, gap, gap_pct and a severity grade."""
    long = split_metrics.where(F.col(split).isin(train, test)).select(
        split, F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("s")
    ).select(split, "s.metric", "s.v")
    wide = long.groupBy("metric").agg(
        F.max(F.when(F.col(split) == train, F.col("v"))).alias("train"),
        F.max(F.when(F.col(split) == test, F.col("v"))).alias("test"),
    )
    names = split_metrics.sparkSession.createDataFrame([(m, i) for i, m in enumerate(metrics)], "metric string, _i int")
    wide = names.join(wide, "metric", "left")
    gap = F.col("train") - F.col("test")
    pct = F.when(F.col("train") > 0, 100.0 * gap / F.col("train"))
    sev = F.when(pct.isNull(), F.lit(None).cast("string")).when(F.abs(pct) > 30, "severe").when(F.abs(pct) > 15, "moderate").otherwise("good")
    return wide.orderBy("_i").select("metric", "train", "test", gap.alias("gap"), pct.alias("gap_pct"), sev.alias("severity"))


def overfitting_verdict(gaps: DataFrame) -> DataFrame:
    auc = gaps.where(F.col("metric") == "auc").select(F.abs(F.col("train") - F.col("test")).alias("auc_gap"))
    counts = gaps.agg(F.count_if(F.col("severity") == "severe").alias("severe_metrics"),
                      F.count_if(F.col("severity") == "moderate").alias("moderate_metrics"))
    g = F.coalesce(F.col("auc_gap"), F.lit(0.0))
    out = counts.crossJoin(auc.unionByName(gaps.sparkSession.range(1).select(F.lit(None).cast("double").alias("auc_gap"))).orderBy(F.col("auc_gap").isNull()).limit(1))
    return out.select(
        "auc_gap", "severe_metrics", "moderate_metrics",
        F.when((g > 0.3) | (F.col("severe_metrics") > 0), "severe")
        .when((g > 0.15) | (F.col("moderate_metrics") > 0), "moderate").otherwise("good").alias("verdict"),
    )
