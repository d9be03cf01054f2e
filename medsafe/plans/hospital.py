"""Hospital record summaries: admissions, diagnoses, prescriptions, labs and ICU stays.

All counts are grouped before they are joined ("aggregate, then join"), so each
summary shuffles every fact table once on its own key and joins tables that
are already one row per key. Null ids identify nothing: they never join and
never form a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medsafe.functions.time import duration
from medsafe.operators.quantiles import approx_quantiles, column_quantiles, grouped_quantiles
from medsafe.session import work_path
from medsafe.sources.tables import load

# The 20 key chemistry and blood-count lab items and their fixed names.
KEY_LABS = {
    50868: "Anion Gap", 50882: "Bicarbonate", 50893: "Calcium Total", 50902: "Chloride",
    50912: "Creatinine", 50931: "Glucose", 50960: "Magnesium", 50970: "Phosphate",
    50971: "Potassium", 50983: "Sodium", 51006: "Urea Nitrogen", 51221: "Hematocrit",
    51222: "Hemoglobin", 51248: "MCH", 51249: "MCHC", 51250: "MCV", 51265: "Platelet Count",
    51277: "RDW", 51279: "Red Blood Cells", 51301: "White Blood Cells",
}

# The 11 ICU vital-sign chart items and their names.
VITAL_SIGNS = {
    220045: "Heart Rate",
    220050: "Arterial Blood Pressure systolic",
    220051: "Arterial Blood Pressure diastolic",
    220052: "Arterial Blood Pressure mean",
    220179: "Non Invasive Blood Pressure systolic",
    220180: "Non Invasive Blood Pressure diastolic",
    220181: "Non Invasive Blood Pressure mean",
    220210: "Respiratory Rate",
    223761: "Temperature Fahrenheit",
    223762: "Temperature Celsius",
    220277: "SpO2",
}


def code_name(codes: dict[int, str], col: str = "itemid") -> Column:
    """Literal map lookup of a code's fixed name."""
    m = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k).cast("bigint"), F.lit(v))])
    return m[F.col(col)]


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round halves to even on the binary value, as NumPy's ``round`` does."""
    f = float(10**places)
    return F.rint(c * F.lit(f)) / F.lit(f)


def keyed_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def icu_totals(icu: DataFrame, key: str, count_name: str, los_name: str) -> DataFrame:
    return icu.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum("los").alias(los_name),
    )


# ---------------------------------------------------------------- dictionary joins


def describe_codes(dx: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Diagnoses or procedures with the title of the exact (code, version) entry; null when none."""
    d = dictionary.select("icd_code", "icd_version", "long_title").dropDuplicates(["icd_code", "icd_version"])
    return dx.join(d, ["icd_code", "icd_version"], "left").select(
        *dx.columns, "long_title"
    )


def describe_items(events: DataFrame, items: DataFrame, cols: list[str] = ["label", "fluid", "category"]) -> DataFrame:
    """Events with the dictionary fields of their item; null when the item is unknown."""
    d = items.select("itemid", *cols).dropDuplicates(["itemid"])
    return events.join(d, "itemid", "left").select(*events.columns, *cols)


def key_lab_events(labs: DataFrame, items: DataFrame, codes: dict[int, str] = KEY_LABS) -> DataFrame:
    """Lab rows of the key items, with the dictionary label and the fixed key-lab name."""
    keep = labs.where(F.col("itemid").isin(list(codes)))  # pushed to the scan
    named = describe_items(keep, items, ["label"])
    return named.select(
        "labevent_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum", "label",
        code_name(codes).alias("lab_name"),
    )


def lab_first_last(key_labs: DataFrame) -> DataFrame:
    """First and last non-null value per (hadm_id, lab_name); null times sort last."""
    order = F.struct(
        F.col("charttime").isNull(), F.col("charttime"), F.col("labevent_id"), F.col("valuenum")
    )
    ordered = F.when(F.col("valuenum").isNotNull(), order)
    return (
        key_labs.where(F.col("hadm_id").isNotNull())
        .groupBy("hadm_id", "lab_name")
        .agg(
            F.min_by("valuenum", ordered).alias("first_value"),
            F.max_by("valuenum", ordered).alias("last_value"),
        )
    )


def measurement_stats(df: DataFrame, name: str, value: str = "valuenum") -> DataFrame:
    """Per name: count, mean, sample std, min, max of non-null values, rounded half-even."""
    v = F.col(value)
    return df.groupBy(name).agg(
        F.count(v).alias("n"),
        round_half_even(F.avg(v)).alias("mean"),
        round_half_even(F.stddev_samp(v)).alias("std"),
        round_half_even(F.min(v)).alias("min"),
        round_half_even(F.max(v)).alias("max"),
    )


# ---------------------------------------------------------------- summaries


def admission_summary(adm, patients, dx, rx, labs, icu) -> DataFrame:
    """One row per admission: stay length, demographics and zero-filled event counts."""
    demo = patients.select("subject_id", "gender", "anchor_age")
    base = adm.withColumn("los_days", duration("admittime", "dischtime")).join(demo, "subject_id", "left")
    out = (
        base.join(keyed_counts(dx, "hadm_id", "num_diagnoses"), "hadm_id", "left")
        .join(keyed_counts(rx, "hadm_id", "num_prescriptions"), "hadm_id", "left")
        .join(keyed_counts(labs, "hadm_id", "num_lab_tests"), "hadm_id", "left")
        .join(icu_totals(icu, "hadm_id", "num_icu_stays", "total_icu_los"), "hadm_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        *adm.columns,
        "los_days",
        "gender",
        "anchor_age",
        F.coalesce("num_diagnoses", zero).alias("num_diagnoses"),
        F.coalesce("num_prescriptions", zero).alias("num_prescriptions"),
        F.coalesce("num_lab_tests", zero).alias("num_lab_tests"),
        F.coalesce("num_icu_stays", zero).alias("num_icu_stays"),
        F.coalesce("total_icu_los", F.lit(0.0)).alias("total_icu_los"),
    )


def patient_summary(patients, adm, dx, rx, labs, icu, procedures: DataFrame | None = None) -> DataFrame:
    """One row per patient: admissions, mean stay, death flag and zero-filled totals, procedures too if given."""
    a = adm.where(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("num_admissions"),
        F.avg(duration("admittime", "dischtime")).alias("avg_los_days"),
        F.max("hospital_expire_flag").alias("ever_died_in_hospital"),
    )
    out = (
        patients.join(a, "subject_id", "left")
        .join(keyed_counts(dx, "subject_id", "total_diagnoses"), "subject_id", "left")
        .join(keyed_counts(rx, "subject_id", "total_prescriptions"), "subject_id", "left")
        .join(keyed_counts(labs, "subject_id", "total_lab_tests"), "subject_id", "left")
        .join(icu_totals(icu, "subject_id", "num_icu_stays", "total_icu_los_days"), "subject_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    of_procedures = []
    if procedures is not None:
        out = out.join(keyed_counts(procedures, "subject_id", "total_procedures"), "subject_id", "left")
        of_procedures = [F.coalesce("total_procedures", zero).alias("total_procedures")]
    return out.select(
        *patients.columns,
        F.coalesce("num_admissions", zero).alias("num_admissions"),
        "avg_los_days",
        F.coalesce("ever_died_in_hospital", F.lit(0)).cast("int").alias("ever_died_in_hospital"),
        F.coalesce("total_diagnoses", zero).alias("total_diagnoses"),
        *of_procedures,
        F.coalesce("total_prescriptions", zero).alias("total_prescriptions"),
        F.coalesce("total_lab_tests", zero).alias("total_lab_tests"),
        F.coalesce("num_icu_stays", zero).alias("num_icu_stays"),
        F.coalesce("total_icu_los_days", F.lit(0.0)).alias("total_icu_los_days"),
    )


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct patients/admissions/stays and ICD-9/ICD-10 rows of one table."""
    cols = set(df.columns)
    null_l = F.lit(None).cast("bigint")
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        (F.count_distinct("subject_id") if "subject_id" in cols else null_l).alias("subjects"),
        (F.count_distinct("hadm_id") if "hadm_id" in cols else null_l).alias("admissions"),
        (F.count_distinct("stay_id") if "stay_id" in cols else null_l).alias("stays"),
        (F.count_if(F.col("icd_version") == 9) if "icd_version" in cols else null_l).alias("icd9_rows"),
        (F.count_if(F.col("icd_version") == 10) if "icd_version" in cols else null_l).alias("icd10_rows"),
    )


def table_profile_approx(name: str, df: DataFrame, log_entries: int = 15) -> DataFrame:
    """As ``table_profile`` with distinct counts from theta sketches, in one pass.

    A sketch is exact up to 2^log_entries values and within about 1% beyond.
    """
    null_l = F.lit(None).cast("bigint")

    def distinct(key: str) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(key, log_entries)).cast("bigint") if key in df.columns else null_l

    def version(n: int) -> Column:
        return F.count_if(F.col("icd_version") == n) if "icd_version" in df.columns else null_l

    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        distinct("subject_id").alias("subjects"), distinct("hadm_id").alias("admissions"), distinct("stay_id").alias("stays"),
        version(9).alias("icd9_rows"), version(10).alias("icd10_rows"),
    ).select(F.lit(name).alias("table_name"), "*")


def mean_events_per_key(name: str, df: DataFrame, key: str = "hadm_id") -> DataFrame:
    keyed = df.where(F.col(key).isNotNull())
    return keyed.agg(
        F.lit(name).alias("table_name"),
        F.count_distinct(key).alias("admissions"),
        F.count(F.lit(1)).alias("events"),
    ).withColumn("mean_per_admission", F.try_divide(F.col("events").cast("double"), F.col("admissions")))


def top_counts(df: DataFrame, keys: list[str], k: int, ties: list[str] | None = None) -> DataFrame:
    """The k most frequent key combinations (a distributed top-k, no full sort)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    return counted.orderBy(F.col("count").desc(), *[F.col(t).asc() for t in (ties or keys)]).limit(k)


# ---------------------------------------------------------------- (spark, base) reports

FACT_TABLES = ["admissions", "icustays", "diagnoses_icd", "prescriptions", "labevents"]


def _t(spark, base, name):
    return load(spark, base, name)


def admission_summary_report(spark: SparkSession, base: str) -> DataFrame:
    return admission_summary(
        _t(spark, base, "admissions"), _t(spark, base, "patients"), _t(spark, base, "diagnoses_icd"),
        _t(spark, base, "prescriptions"), _t(spark, base, "labevents"), _t(spark, base, "icustays"),
    )


def patient_summary_report(spark: SparkSession, base: str) -> DataFrame:
    return patient_summary(
        _t(spark, base, "patients"), _t(spark, base, "admissions"), _t(spark, base, "diagnoses_icd"),
        _t(spark, base, "prescriptions"), _t(spark, base, "labevents"), _t(spark, base, "icustays"),
        _t(spark, base, "procedures_icd"),
    )


def procedures_with_titles(spark: SparkSession, base: str) -> DataFrame:
    return describe_codes(_t(spark, base, "procedures_icd"), _t(spark, base, "d_icd_procedures"))


def diagnoses_with_titles(spark: SparkSession, base: str) -> DataFrame:
    return describe_codes(_t(spark, base, "diagnoses_icd"), _t(spark, base, "d_icd_diagnoses"))


def labs_with_labels(spark: SparkSession, base: str) -> DataFrame:
    return describe_items(_t(spark, base, "labevents"), _t(spark, base, "d_labitems"))


def key_lab_events_report(spark: SparkSession, base: str) -> DataFrame:
    return key_lab_events(_t(spark, base, "labevents"), _t(spark, base, "d_labitems"))


def lab_first_last_report(spark: SparkSession, base: str) -> DataFrame:
    return lab_first_last(key_lab_events_report(spark, base))


def lab_measurement_stats(spark: SparkSession, base: str) -> DataFrame:
    return measurement_stats(key_lab_events_report(spark, base), "lab_name")


def fact_table_profile(spark: SparkSession, base: str) -> DataFrame:
    out = None
    for t in FACT_TABLES:
        p = table_profile(t, _t(spark, base, t))
        out = p if out is None else out.unionByName(p)
    return out


def fact_table_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    out = None
    for t in FACT_TABLES:
        p = table_profile_approx(t, _t(spark, base, t))
        out = p if out is None else out.unionByName(p)
    return out


def mean_events_per_admission(spark: SparkSession, base: str) -> DataFrame:
    out = None
    for t in ["diagnoses_icd", "prescriptions", "labevents"]:
        p = mean_events_per_key(t, _t(spark, base, t))
        out = p if out is None else out.unionByName(p)
    return out


def hospital_stay_statistics(spark: SparkSession, base: str) -> DataFrame:
    adm = _t(spark, base, "admissions").select(
        duration("admittime", "dischtime").alias("los"), "hospital_expire_flag"
    )
    basic = adm.agg(
        F.count(F.lit(1)).alias("admissions"),
        F.avg("los").alias("mean_los_days"),
        (F.avg("hospital_expire_flag") * 100.0).alias("mortality_pct"),
    )
    med = grouped_quantiles(adm, "los", [0.5], names=["median_los_days"]).select("median_los_days")
    return basic.crossJoin(med).select("admissions", "mean_los_days", "median_los_days", "mortality_pct")


def icu_stay_statistics(spark: SparkSession, base: str) -> DataFrame:
    icu = _t(spark, base, "icustays")
    basic = icu.agg(
        F.count_distinct("stay_id").alias("stays"),
        F.count_distinct("subject_id").alias("patients"),
        F.avg("los").alias("mean_los"),
    )
    med = grouped_quantiles(icu, "los", [0.5], names=["median_los"]).select("median_los")
    return basic.crossJoin(med).select("stays", "patients", "mean_los", "median_los")


def care_unit_distribution(spark: SparkSession, base: str) -> DataFrame:
    icu = _t(spark, base, "icustays").where(F.col("first_careunit").isNotNull())
    return icu.groupBy(F.col("first_careunit").alias("care_unit")).agg(F.count(F.lit(1)).alias("count"))


DESCRIBED = ["los_days", "num_diagnoses", "num_prescriptions", "num_lab_tests"]


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column, long form."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("s")
    ).select("s.column_name", "s.v")
    moments = stacked.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = column_quantiles(df, cols, [0.25, 0.5, 0.75]).select("column_name", "q25", "q50", "q75")
    return moments.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def admission_summary_describe(spark: SparkSession, base: str) -> DataFrame:
    return describe_numeric(admission_summary_report(spark, base), DESCRIBED)


def top_diagnoses(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    titled = diagnoses_with_titles(spark, base).where(F.col("long_title").isNotNull())
    return top_counts(titled, ["icd_code", "long_title"], k)


def top_procedures(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most frequent procedures that have a title."""
    titled = procedures_with_titles(spark, base).where(F.col("long_title").isNotNull())
    return top_counts(titled, ["icd_code", "long_title"], k)


def top_lab_items(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    labs = _t(spark, base, "labevents").select("itemid")
    # Count per item first (map-side combine), then attach the label.
    counts = labs.groupBy("itemid").agg(F.count(F.lit(1)).alias("count"))
    items = _t(spark, base, "d_labitems").select("itemid", "label").where(F.col("label").isNotNull())
    return (
        counts.join(items, "itemid")
        .orderBy(F.col("count").desc(), F.col("itemid").asc())
        .limit(k)
        .select("itemid", "label", "count")
    )


def top_prescribed_drugs(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    rx = _t(spark, base, "prescriptions").where(F.col("drug").isNotNull())
    return top_counts(rx, ["drug"], k)


def prescriptions_with_durations(rx: DataFrame) -> DataFrame:
    return rx.withColumn("duration_hours", duration("starttime", "stoptime", "hours"))


def prescription_durations(spark: SparkSession, base: str) -> DataFrame:
    return prescriptions_with_durations(_t(spark, base, "prescriptions"))


def prescription_profile(spark: SparkSession, base: str) -> DataFrame:
    rx = _t(spark, base, "prescriptions")
    return rx.agg(
        F.count(F.lit(1)).alias("prescriptions"),
        F.count_distinct("drug").alias("unique_drugs"),
        F.count_distinct("hadm_id").alias("admissions"),
        F.try_divide(F.count("hadm_id").cast("double"), F.count_distinct("hadm_id")).alias("mean_per_admission"),
    )


def hospital_summary_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the patient summary and its side tables; return the patient summary.

    Side tables: admission summary with procedure counts, diagnoses and procedures
    with titles, prescriptions with durations, key lab rows with their first/last values, ICU
    stays, and vital signs with their range per stay. What builds on a side table reads it back.
    """
    out = out_dir or work_path(spark, "hospital_summary")

    def written(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    performed = keyed_counts(_t(spark, base, "procedures_icd"), "hadm_id", "num_procedures")
    admissions = admission_summary_report(spark, base).join(performed, "hadm_id", "left")
    written("admission_summary", admissions.fillna(0, ["num_procedures"]))
    written("diagnoses_with_titles", diagnoses_with_titles(spark, base))
    written("procedures_with_titles", procedures_with_titles(spark, base))
    written("prescriptions", prescription_durations(spark, base))
    written("lab_first_last", lab_first_last(written("key_lab_events", key_lab_events_report(spark, base))))
    written("icustays", _t(spark, base, "icustays"))
    written("vitals_per_stay", vitals_per_stay(written("vital_signs", key_vital_signs_report(spark, base))))
    return written("patient_summary", patient_summary_report(spark, base))


def lab_result_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile per key lab (rank error about 1 / accuracy).

    Uses Spark's mergeable quantile sketch, so memory per lab stays bounded
    however many results the table holds.
    """
    labs = key_lab_events_report(spark, base)
    names = labs.select("lab_name").distinct()
    q = approx_quantiles(labs, "valuenum", [0.01, 0.5, 0.99], ["lab_name"], accuracy)
    return names.join(q, "lab_name", "left").select(
        "lab_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.col("q1").alias("q01"), "q50", "q99"
    )


# ---------------------------------------------------------------- ICU vital signs


def extract_vitals(chartevents: DataFrame, codes: dict[int, str] = VITAL_SIGNS) -> DataFrame:
    """Chart events of the vital-sign items, named; no unit conversion."""
    return chartevents.where(F.col("itemid").isin(list(codes))).withColumn("vital_sign", code_name(codes))


def vitals_per_stay(vitals: DataFrame) -> DataFrame:
    """Mean, minimum and maximum of each vital sign per ICU stay, long form."""
    v = F.col("valuenum")
    return vitals.where(F.col("stay_id").isNotNull()).groupBy("stay_id", "vital_sign").agg(
        F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max")
    )


def vital_sign_stats(vitals: DataFrame) -> DataFrame:
    """Count, mean, sample std, min and max per vital sign, rounded half-even to 2 places."""
    return measurement_stats(vitals, "vital_sign")


# ---------------------------------------------------------------- typed ingest of text tables

INGEST_TABLES = ["patients", "admissions", "icustays", "diagnoses_icd", "procedures_icd", "prescriptions", "labevents",
                 "chartevents", "d_icd_diagnoses", "d_icd_procedures", "d_labitems"]
#: Quotes inside a text are doubled, so any text, line feeds and backslashes included, reads back as it was.
TEXT_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _typed(field: T.StructField) -> Column:
    """A text column as its declared type: text as it stands, blank numbers and dates as null."""
    c = F.col(field.name)
    return c if isinstance(field.dataType, T.StringType) else F.when(F.trim(c) != "", c).cast(field.dataType).alias(field.name)


def read_text_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A headered CSV table: every column read as text, then cast to the declared types.

    Time columns are parsed from ``yyyy-MM-dd HH:mm:ss`` text (blank is null;
    malformed text is an error), dates from ``yyyy-MM-dd``. Texts may hold line feeds, so
    each file is read by one task; large exports should come in several files.
    """
    from medsafe.functions.time import parse_timestamps
    from medsafe.sources.tables import SCHEMAS

    schema = SCHEMAS[name]
    raw = spark.read.options(**TEXT_FORMAT, multiLine=True, inferSchema=False).csv(path)
    ts_cols = [f.name for f in schema.fields if f.dataType.simpleString() == "timestamp_ntz"]
    typed = parse_timestamps(raw, ts_cols)
    return typed.select(*[
        F.col(f.name) if f.name in ts_cols else _typed(f)
        for f in schema.fields
    ])


def ingest_hospital_tables(spark: SparkSession, folder: str, out_dir: str | None = None,
                           tables: list[str] = INGEST_TABLES) -> DataFrame:
    """Read each ``<folder>/<table>`` CSV with declared types, store it as Parquet, profile it."""
    out = out_dir or work_path(spark, "hospital_ingest")
    profiles = None
    for t in tables:
        typed = read_text_table(spark, f"{folder}/{t}", t)
        typed.write.mode("overwrite").parquet(f"{out}/{t}.parquet")
        stored = spark.read.parquet(f"{out}/{t}.parquet")
        p = table_profile(t, stored)
        profiles = p if profiles is None else profiles.unionByName(p)
    return profiles


# ---------------------------------------------------------------- reports on chart events


def key_vital_signs_report(spark: SparkSession, base: str) -> DataFrame:
    return extract_vitals(load(spark, base, "chartevents"))


def vitals_per_stay_report(spark: SparkSession, base: str) -> DataFrame:
    return vitals_per_stay(key_vital_signs_report(spark, base))


def vital_sign_stats_report(spark: SparkSession, base: str) -> DataFrame:
    return vital_sign_stats(key_vital_signs_report(spark, base))
