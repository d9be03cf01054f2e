"""Patient features: drug-signal exposure, latest panel labs, rule label and encodings.

Prescriptions are matched to adverse-event signals on the normalised drug name
through a per-name lookup with one row per distinct name; exposure is
aggregated per admission and then averaged per patient. Labs are reduced to
the latest value per admission and panel label before pivoting to columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medsafe.functions.hashing import uniform
from medsafe.functions.risk import age_group, polypharmacy
from medsafe.functions.text import normalize_key, strip_unicode
from medsafe.operators.quantiles import column_medians, column_quantiles
from medsafe.operators.ranking import row_positions
from medsafe.plans import drug_safety, hospital
from medsafe.session import materialize, session_memo, work_path
from medsafe.sources.tables import load

HIGH_RISK_RATE = 0.1
# Labs the risk model reads, by dictionary label.
MODEL_LAB_PANEL = [
    "Creatinine",
    "Alanine Aminotransferase (ALT)",
    "Aspartate Aminotransferase (AST)",
    "Hemoglobin",
    "White Blood Cells",
    "Platelet Count",
]
EXPOSURE_COLS = [
    "num_drugs", "mean_adr_rate", "max_adr_rate", "std_adr_rate", "mean_severe_rate",
    "max_severe_rate", "num_high_risk_drugs", "polypharmacy_flag", "major_polypharmacy_flag",
]
# Columns of the merged set that are not model features.
NON_FEATURES = ["subject_id", "anchor_year", "anchor_year_group", "dod", "ADR_flag"]


def lab_column(label: str) -> str:
    """``lab_`` + the first 20 characters of the lower-cased, underscored label."""
    return "lab_" + label.lower().replace(" ", "_")[:20]


#: Columns of the panel labs that are among the key lab items.
PANEL_COLUMNS = sorted(lab_column(x) for x in MODEL_LAB_PANEL if x in hospital.KEY_LABS.values())
#: The first three panel columns by name are checked for extreme values.
FLAGGED_LABS = PANEL_COLUMNS[:3]


# ---------------------------------------------------------------- exposure


def prescription_signals(rx: DataFrame, lookup: DataFrame, high_risk: float = HIGH_RISK_RATE) -> DataFrame:
    """Each prescription with its drug's signal; unmatched names get rates 0."""
    lk = materialize(lookup.select("name_key", "adr_rate", "severe_rate"))
    out = rx.withColumn("drug_normalized", normalize_key("drug")).join(
        lk, F.col("drug_normalized") == F.col("name_key"), "left"
    )
    rate = F.coalesce("adr_rate", F.lit(0.0))
    return out.select(
        "subject_id", "hadm_id", "pharmacy_id", "drug", "drug_normalized",
        rate.alias("adr_rate"),
        F.coalesce("severe_rate", F.lit(0.0)).alias("severe_rate"),
        F.when(rate > high_risk, 1).otherwise(0).cast("int").alias("high_risk_drug"),
    )


def drug_exposure(signals: DataFrame, keys: list[str] = ["subject_id", "hadm_id"]) -> DataFrame:
    """Per admission: prescription count, signal mean/max/std and polypharmacy flags."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    agg = signals.where(cond).groupBy(*keys).agg(
        F.count("pharmacy_id").alias("num_drugs"),
        F.avg("adr_rate").alias("mean_adr_rate"),
        F.max("adr_rate").alias("max_adr_rate"),
        F.coalesce(F.stddev_samp("adr_rate"), F.lit(0.0)).alias("std_adr_rate"),
        F.avg("severe_rate").alias("mean_severe_rate"),
        F.max("severe_rate").alias("max_severe_rate"),
        F.sum("high_risk_drug").cast("bigint").alias("num_high_risk_drugs"),
    )
    return agg.withColumn("polypharmacy_flag", polypharmacy("num_drugs", 5)).withColumn(
        "major_polypharmacy_flag", polypharmacy("num_drugs", 10)
    )


def mean_per_patient(per_admission: DataFrame, cols: list[str]) -> DataFrame:
    """Unweighted mean over a patient's admissions of each column (maxima and flags too)."""
    return per_admission.groupBy("subject_id").agg(*[F.avg(c).cast("double").alias(c) for c in cols])


# ---------------------------------------------------------------- labs


def latest_labs(key_labs: DataFrame, panel: list[str] = MODEL_LAB_PANEL) -> DataFrame:
    """Latest non-null value per (subject, admission, label); a null time loses."""
    order = F.struct(
        F.col("charttime").isNotNull(), F.col("charttime"), F.col("labevent_id"), F.col("valuenum")
    )
    return (
        key_labs.where(
            F.col("lab_name").isin(panel) & F.col("hadm_id").isNotNull() & F.col("label").isNotNull()
        )
        .groupBy("subject_id", "hadm_id", "label")
        .agg(F.max_by("valuenum", F.when(F.col("valuenum").isNotNull(), order)).alias("latest_value"))
    )


def panel_labels(latest: DataFrame) -> list[str]:
    """Labels that have at least one value (bounded by the panel size)."""
    rows = latest.where(F.col("latest_value").isNotNull()).select("label").distinct().collect()
    return sorted(r["label"] for r in rows)


def lab_panel_wide(latest: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """One row per admission with a value, one ``lab_`` column per label with any value."""
    labels = panel_labels(latest) if labels is None else labels
    vals = latest.where(F.col("latest_value").isNotNull())
    return vals.groupBy("subject_id", "hadm_id").agg(
        *[F.max(F.when(F.col("label") == lb, F.col("latest_value"))).alias(lab_column(lb)) for lb in labels]
    )


def lab_cols(df: DataFrame) -> list[str]:
    return sorted(c for c in df.columns if c.startswith("lab_"))


# ---------------------------------------------------------------- labels


def extreme_flags(df: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99, approx: bool = False) -> DataFrame:
    """``flag_<col>`` = 1 when strictly outside the column's [lo, hi] quantiles; null gives 0."""
    if approx:
        stacked = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("s")
        ).select("s.column_name", "s.v")
        q = (
            stacked.where(F.col("v").isNotNull()).groupBy("column_name")
            .agg(F.percentile_approx("v", [lo, hi], 100000).alias("q")).collect()
        )
        cuts = {r["column_name"]: (r["q"][0], r["q"][1]) for r in q}
    else:
        q = column_quantiles(df, cols, [lo, hi]).collect()
        names = [c for c in q[0].asDict() if c.startswith("q")] if q else []
        cuts = {r["column_name"]: (r[names[0]], r[names[1]]) for r in q if r["n"] > 0}
    out = df
    for c in cols:
        if c in cuts:
            a, b = cuts[c]
            flag = F.when((F.col(c) > F.lit(b)) | (F.col(c) < F.lit(a)), 1).otherwise(0)
        else:
            flag = F.lit(0)
        out = out.withColumn(f"flag_{c}", flag.cast("int"))
    return out


def rule_points(df: DataFrame, flag_cols: list[str], thresholds: dict | None = None) -> DataFrame:
    """Rule-based adverse-reaction points and ``ADR_flag`` (points >= cutoff)."""
    t = {"mean_adr": 0.1, "max_adr": 0.15, "drugs": 5, "many_drugs": 10, "age": 65, "cutoff": 4}
    t.update(thresholds or {})

    def pts(cond, n):
        return F.when(cond, F.lit(n)).otherwise(F.lit(0))

    points = (
        pts(F.col("mean_adr_rate") > t["mean_adr"], 3)
        + pts(F.col("max_adr_rate") > t["max_adr"], 2)
        + pts(F.col("num_drugs") >= t["drugs"], 2)
        + pts(F.col("num_drugs") >= t["many_drugs"], 2)
        + pts(F.col("anchor_age") > t["age"], 1)
    )
    for f in flag_cols:
        points = points + F.coalesce(F.col(f), F.lit(0))
    return df.withColumn("points", points.cast("int")).withColumn(
        "ADR_flag", F.when(F.col("points") >= t["cutoff"], 1).otherwise(0).cast("int")
    )


def flip_labels(df: DataFrame, key: str, label: str, rate: float = 0.1, seed: int = 42, name: str | None = None) -> DataFrame:
    """Opt-in label noise: flip the label where u(key) < rate (reproducible per key)."""
    flipped = F.when(uniform(key, seed, "label_noise") < rate, 1 - F.col(label)).otherwise(F.col(label))
    return df.withColumn(name or label, flipped.cast("int"))


def encode_sorted_rank(df: DataFrame, col: str, name: str, null_as: str = "nan") -> DataFrame:
    """Each value's 0-based rank among the sorted distinct values (null counts as ``nan``)."""
    v = F.coalesce(F.col(col), F.lit(null_as))
    values = df.select(v.alias("_v")).distinct()
    ranks = row_positions(values, [F.col("_v").asc()], "_pos")
    codes = ranks.select("_v", (F.col("_pos") - 1).cast("int").alias(name))
    return df.withColumn("_v", v).join(codes, "_v", "left").drop("_v")


# ---------------------------------------------------------------- table builders


class PatientTables:
    """Builds the patient-level tables of one base folder, each at most once."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def t(self, name: str) -> DataFrame:
        return load(self.spark, self.base, name)

    def lookup(self) -> DataFrame:
        return self._get("lookup", lambda: session_memo(
            self.spark, "signal-lookup", self.base,
            lambda: drug_safety.drug_signal_lookup(drug_safety.drug_safety(self.spark, self.base))))

    def signals(self) -> DataFrame:
        return self._get("signals", lambda: prescription_signals(self.t("prescriptions"), self.lookup()))

    def exposure(self) -> DataFrame:
        return self._get("exposure", lambda: drug_exposure(self.signals()))

    def exposure_mean(self) -> DataFrame:
        """Stored, since the label, the merged set and reports all read it."""
        return self._get("exposure_mean", lambda: materialize(mean_per_patient(self.exposure(), EXPOSURE_COLS)))

    def latest(self) -> DataFrame:
        return self._get("latest", lambda: latest_labs(hospital.key_lab_events(self.t("labevents"), self.t("d_labitems"))))

    def panel(self) -> DataFrame:
        """Stored, so that all lab events are read once, and not again for every quantile and join."""
        return self._get("panel", lambda: materialize(lab_panel_wide(materialize(self.latest()))))

    def full_patient_panel(self) -> DataFrame:
        """As ``patient_panel``, with a column for every panel lab, whether it has values or not."""
        p = self.panel()
        missing = [F.lit(None).cast("double").alias(c) for c in PANEL_COLUMNS if c not in p.columns]
        return mean_per_patient(p.select("*", *missing), PANEL_COLUMNS)

    def patient_panel(self) -> DataFrame:
        def build():
            p = self.panel()
            return mean_per_patient(p, lab_cols(p))
        return self._get("patient_panel", build)

    def patients_with_labs(self) -> DataFrame:
        return self.t("patients").select("subject_id").join(self.full_patient_panel(), "subject_id", "left")

    def lab_flags(self, approx: bool = False) -> DataFrame:
        def build():
            df = self.patients_with_labs()
            first3 = FLAGGED_LABS
            out = extreme_flags(df, first3, approx=approx)
            return out.select("subject_id", *[f"flag_{c}" for c in first3])
        return self._get(f"flags{approx}", build)

    def rule_label(self) -> DataFrame:
        def build():
            flags = self.lab_flags()
            fcols = [c for c in flags.columns if c.startswith("flag_")]
            df = (
                self.t("patients").select("subject_id", "anchor_age")
                .join(self.exposure_mean(), "subject_id", "left")
                .join(flags, "subject_id", "left")
            )
            return rule_points(df, fcols)
        return self._get("rule", build)

    def summary(self) -> DataFrame:
        return self._get("summary", lambda: hospital.patient_summary(
            self.t("patients"), self.t("admissions"), self.t("diagnoses_icd"),
            self.t("prescriptions"), self.t("labevents"), self.t("icustays"),
        ))

    def merged(self) -> DataFrame:
        """Patient summary + exposure means + lab panel + rule label, one row per patient.

        Each part is stored before the next is joined: a task that counts and sorts for all joins at once
        needs the memory of all of them together.
        """
        def build():
            label = materialize(self.rule_label().select("subject_id", "ADR_flag"))
            return (
                materialize(self.summary())
                .join(self.exposure_mean(), "subject_id", "left")
                .join(materialize(self.patient_panel()), "subject_id", "left")
                .join(label, "subject_id", "left")
            )
        return self._get("merged", lambda: session_memo(self.spark, "merged", self.base, build))


def feature_columns(merged: DataFrame, exclude: list[str] = NON_FEATURES) -> list[str]:
    return [c for c in merged.columns if c not in exclude and not c.startswith("_")]


def feature_matrix(merged: DataFrame) -> DataFrame:
    """Key, model features (gender encoded as its sorted rank) and label."""
    feats = feature_columns(merged)
    enc = encode_sorted_rank(merged, "gender", "_gender_code")
    cols = [F.col("_gender_code").alias("gender") if c == "gender" else F.col(c).cast("double").alias(c) for c in feats]
    return enc.select("subject_id", *cols, F.col("ADR_flag").cast("int").alias("ADR_flag"))


# ---------------------------------------------------------------- (spark, base) reports


def prescription_drug_signals(spark: SparkSession, base: str) -> DataFrame:
    return PatientTables(spark, base).signals()


def drug_exposure_report(spark: SparkSession, base: str) -> DataFrame:
    return PatientTables(spark, base).exposure()


def patient_exposure_mean(spark: SparkSession, base: str) -> DataFrame:
    return PatientTables(spark, base).exposure_mean()


def latest_lab_values(spark: SparkSession, base: str) -> DataFrame:
    return PatientTables(spark, base).latest()


def lab_panel_wide_report(spark: SparkSession, base: str) -> DataFrame:
    return PatientTables(spark, base).panel()


def patient_lab_panel(spark: SparkSession, base: str) -> DataFrame:
    return PatientTables(spark, base).patient_panel()


def patient_age_groups(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "patients").select("subject_id", "anchor_age", age_group("anchor_age").alias("age_group"))


def lab_extreme_flags(spark: SparkSession, base: str) -> DataFrame:
    return PatientTables(spark, base).lab_flags()


def lab_extreme_flags_approx(spark: SparkSession, base: str) -> DataFrame:
    return PatientTables(spark, base).lab_flags(approx=True)


def rule_risk_label(spark: SparkSession, base: str) -> DataFrame:
    return PatientTables(spark, base).rule_label().select("subject_id", "points", "ADR_flag")


def label_noise_flip(spark: SparkSession, base: str) -> DataFrame:
    lab = PatientTables(spark, base).rule_label().select("subject_id", "ADR_flag")
    return flip_labels(lab, "subject_id", "ADR_flag", 0.1, 42, "ADR_flag_noisy")


def gender_encoding(spark: SparkSession, base: str) -> DataFrame:
    p = load(spark, base, "patients").select("subject_id", "gender")
    return encode_sorted_rank(p, "gender", "gender_code")


def lab_median_imputation(spark: SparkSession, base: str) -> DataFrame:
    df = PatientTables(spark, base).patients_with_labs()
    cols = lab_cols(df)
    med = column_medians(df, cols)
    return df.select(
        "subject_id",
        *[(F.coalesce(F.col(c), F.lit(med[c])) if med[c] is not None else F.col(c)).cast("double").alias(c) for c in cols],
    )


def background_sample(df: DataFrame, key: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by u(key) (distributed top-k)."""
    return df.orderBy(uniform(key, seed, "background"), F.col(key)).limit(n)


def explainer_background_sample(spark: SparkSession, base: str) -> DataFrame:
    return background_sample(load(spark, base, "patients"), "subject_id", 100, 42)


def tail_fraction(df: DataFrame, order: str, fraction: float = 0.15) -> DataFrame:
    """The last floor(fraction * n) rows in ``order``; none when that is 0."""
    n = df.count()
    m = int(fraction * n)
    if m == 0:
        return df.limit(0)
    pos = row_positions(df, [F.col(order).asc()], "_pos")
    return pos.where(F.col("_pos") > n - m).drop("_pos")


def audit_tail_rows(spark: SparkSession, base: str) -> DataFrame:
    return tail_fraction(load(spark, base, "patients"), "subject_id", 0.15)


def patient_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    return feature_matrix(PatientTables(spark, base).merged())


def patient_feature_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged set, the feature matrix and the label; return the merged set."""
    out = out_dir or work_path(spark, "patient_features")
    merged = PatientTables(spark, base).merged()
    merged.write.mode("overwrite").parquet(f"{out}/merged")
    m = spark.read.parquet(f"{out}/merged")
    feature_matrix(m).drop("ADR_flag").write.mode("overwrite").parquet(f"{out}/features")
    m.select("subject_id", "ADR_flag").write.mode("overwrite").parquet(f"{out}/label")
    return m


def load_or_build(spark: SparkSession, path: str, build) -> tuple[DataFrame, bool]:
    """Stored table at ``path`` if present, else ``build()`` written there first; (table, reused)."""
    from pyspark.sql.utils import AnalysisException

    try:
        df = spark.read.parquet(path)
        df.schema  # resolves the files
        return df, True
    except AnalysisException:
        build().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path), False


def feature_store_resume(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Patient features from the store when present, otherwise built from raw tables and stored."""
    from medsafe.session import checkpoint_root, input_fingerprint
    import hashlib

    release = hashlib.sha1(f"{base} {input_fingerprint(spark, base)}".encode()).hexdigest()[:16]
    path = store or f"{checkpoint_root(spark)}/medsafe/feature-store/{release}"
    df, reused = load_or_build(spark, path, lambda: feature_matrix(PatientTables(spark, base).merged()))
    return df.withColumn("from_store", F.lit(reused))


def patient_lab_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean of all results of each panel lab per patient, for results without an admission or a time."""
    items = {i: lab_column(n) for i, n in hospital.KEY_LABS.items() if lab_column(n) in PANEL_COLUMNS}
    labs = load(spark, base, "labevents").where(F.col("valuenum").isNotNull() & F.col("itemid").isin(list(items)))
    return labs.groupBy("subject_id").agg(
        *[F.avg(F.when(F.col("itemid") == i, F.col("valuenum"))).alias(c) for i, c in sorted(items.items(), key=lambda x: x[1])]
    )


def peak_concurrent_drugs(spark: SparkSession, base: str) -> DataFrame:
    """Largest number of different drugs prescribed at one moment of each admission, and when it was first reached.

    Overlapping prescriptions of one drug are joined into one stretch; then every start counts one
    drug more and every end one less.
    """
    keys = ["subject_id", "hadm_id"]
    rx = load(spark, base, "prescriptions")
    active = rx.where(F.col("stoptime") > F.col("starttime")).select(
        *keys, F.upper(strip_unicode("drug")).alias("drug"), "starttime", "stoptime"
    ).where("drug is not null")
    by_drug = Window.partitionBy(*keys, "drug").orderBy("starttime", "stoptime")
    reached = F.max("stoptime").over(by_drug.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum("opens").over(by_drug.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = (
        active.withColumn("opens", F.when(F.col("starttime") <= reached, 0).otherwise(1)).withColumn("stretch", stretch)
        .groupBy(*keys, "drug", "stretch").agg(F.min("starttime").alias("starttime"), F.max("stoptime").alias("stoptime"))
    )
    steps = joined.select(*keys, F.explode(F.array(
        F.struct(F.col("starttime").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stoptime").alias("at"), F.lit(-1).alias("change"))
    )).alias("s")).groupBy(*keys, "s.at").agg(F.sum("s.change").alias("change"))
    running = F.sum("change").over(Window.partitionBy(*keys).orderBy("at"))
    peaks = steps.withColumn("n", running).groupBy(*keys).agg(F.max(F.struct("n", F.negative(F.unix_micros(F.col("at").cast("timestamp"))).alias("first"), "at")).alias("p"))
    found = rx.select(*keys).distinct().alias("r").join(
        peaks.alias("p"), F.col("r.subject_id").eqNullSafe(F.col("p.subject_id")) & F.col("r.hadm_id").eqNullSafe(F.col("p.hadm_id")), "left"
    ).select("r.*", F.coalesce(F.col("p.p.n"), F.lit(0)).cast("bigint").alias("peak_drugs"), F.col("p.p.at").alias("peak_start"))
    return found.withColumns({
        "polypharmacy_flag": polypharmacy("peak_drugs", 5), "major_polypharmacy_flag": polypharmacy("peak_drugs", 10)})
