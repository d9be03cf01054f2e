"""What was known at a moment: patients before an admission, lab values around the start of a drug.

Events of one patient or admission are put in one order of time and read in a
single pass, which carries along what is known so far. Nothing is paired with everything before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medsafe.functions.text import normalize_term
from medsafe.functions.time import duration
from medsafe.plans.hospital import key_lab_events_report, keyed_counts
from medsafe.session import work_path
from medsafe.sources.tables import load

#: Labs whose last value before an admission is kept.
LAST_LABS = {50912: "last_creatinine", 51222: "last_hemoglobin", 51265: "last_platelet_count", 51301: "last_white_blood_cells"}


def admission_history(adm: DataFrame, dx: DataFrame, rx: DataFrame, icu: DataFrame, labs: DataFrame) -> DataFrame:
    """Per admission: earlier stays, what happened in them, and the last lab values, all strictly before its start.

    A stay is known once both its start and its end have passed. A lab result is known from its chart time on.
    """
    counts = {"prior_diagnoses": dx, "prior_prescriptions": rx, "prior_icu_stays": icu}
    stays = adm.select("subject_id", "hadm_id", "admittime", "dischtime")
    ended = stays.where("admittime is not null and dischtime is not null")
    for name, table in counts.items():
        ended = ended.join(keyed_counts(table, "hadm_id", name), "hadm_id", "left")
    ended = ended.select("subject_id", F.greatest("admittime", "dischtime").alias("at"), F.lit(1).alias("kind"), F.lit(1).alias("stay"), "dischtime", *counts)
    starts = stays.select("subject_id", "hadm_id", F.col("admittime").alias("at"), F.lit(0).alias("kind"))
    results = labs.where(F.col("itemid").isin(list(LAST_LABS)) & F.col("valuenum").isNotNull() & F.col("charttime").isNotNull()).select(
        "subject_id", F.col("charttime").alias("at"), F.lit(1).alias("kind"), "labevent_id", "itemid", "valuenum")
    events = starts.unionByName(ended, allowMissingColumns=True).unionByName(results, allowMissingColumns=True)
    # Admissions come before all else of the same moment, so only earlier events are known to them.
    known = Window.partitionBy("subject_id").orderBy("at", "kind", "labevent_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(known), F.lit(0)).cast("long")

    seen = events.select(
        "subject_id", "hadm_id", "at", "kind", total("stay").alias("prior_admissions"),
        duration(F.max("dischtime").over(known), F.col("at")).alias("days_since_discharge"),
        *(total(c).alias(c) for c in counts),
        *(F.last(F.when(F.col("itemid") == item, F.col("valuenum")), ignorenulls=True).over(known).alias(name) for item, name in LAST_LABS.items()),
    )
    return seen.where("kind = 0").drop("kind").withColumnRenamed("at", "admittime")


def admission_history_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write and return what was known about the patient before each admission."""
    out = out_dir or work_path(spark, "admission_history")
    tables = (load(spark, base, t) for t in ("admissions", "diagnoses_icd", "prescriptions", "icustays", "labevents"))
    admission_history(*tables).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def lab_change_after_drug(rx: DataFrame, key_labs: DataFrame) -> DataFrame:
    """Per drug and key lab: the last value up to the drug's first dose in an admission, against the admission's last value after it."""
    starts = (
        rx.where("hadm_id is not null and starttime is not null").withColumn("drugname", normalize_term("drug")).where("drugname is not null")
        .groupBy("hadm_id", "drugname").agg(F.min("starttime").alias("at"))
    )
    results = key_labs.where("hadm_id is not null and charttime is not null and valuenum is not null")
    # The last result of all is also the last one after a start, if it is later than that.
    final = results.groupBy("hadm_id", "lab_name").agg(F.max(F.struct("charttime", "labevent_id", "valuenum")).alias("final"))
    asked = starts.join(final, "hadm_id").where("final.charttime > at").select(
        "hadm_id", "lab_name", "at", F.lit(1).alias("kind"), "drugname", F.col("final.valuenum").alias("after"))
    measured = results.select("hadm_id", "lab_name", F.col("charttime").alias("at"), F.lit(0).alias("kind"), "labevent_id", "valuenum")
    so_far = Window.partitionBy("hadm_id", "lab_name").orderBy("at", "kind", "labevent_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = asked.unionByName(measured, allowMissingColumns=True)
    compared = events.withColumn("before", F.last("valuenum", ignorenulls=True).over(so_far)).where("kind = 1 and before is not null")
    return compared.groupBy("drugname", "lab_name").agg(
        F.count(F.lit(1)).alias("admissions"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"),
        F.count_if(F.col("after") > F.col("before")).alias("rises"),
    )


def lab_change_after_drug_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the change of key labs after the start of each drug."""
    out = out_dir or work_path(spark, "lab_change_after_drug")
    lab_change_after_drug(load(spark, base, "prescriptions"), key_lab_events_report(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
