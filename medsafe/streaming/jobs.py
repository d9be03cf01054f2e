"""Incremental jobs: latest panel labs, admission drug exposure, suspect-drug counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medsafe.functions.text import normalize_term
from medsafe.plans import drug_safety, features, hospital
from medsafe.session import materialize
from medsafe.sources import extracts
from medsafe.sources.tables import load
from medsafe.streaming.tables import read_or_none, run_available, stream_paths, stream_table, upsert

LAB_KEYS = ["subject_id", "hadm_id", "label"]
EXPOSURE_KEYS = ["subject_id", "hadm_id"]


def latest_lab_stream(spark: SparkSession, lab_folder: str, items: DataFrame, out: str | None = None,
                      pattern: str | None = None) -> DataFrame:
    """Keep the latest panel value per (subject, admission, label) as lab rows stream in.

    The state is the streaming aggregate ``max_by(value, (time known, time,
    id, value))`` per key, so a late row still wins when its chart time is
    later, a repeated row changes nothing, and no row is dropped for lateness
    (no watermark). Each micro-batch upserts the keys it changed.
    """
    table, ckpt = stream_paths(spark, "key_lab_latest", out)
    labs = stream_table(spark, lab_folder, "labevents", pattern)
    latest = features.latest_labs(hospital.key_lab_events(labs, items))
    q = (
        latest.writeStream.outputMode("update")
        .foreachBatch(lambda df, _id: upsert(df, table, LAB_KEYS))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return _result(spark, table, ["subject_id", "hadm_id", "label", "latest_value"])


def exposure_stream(spark: SparkSession, rx_folder: str, lookup: DataFrame, out: str | None = None,
                    pattern: str | None = None) -> DataFrame:
    """Maintain per-admission drug exposure as prescription rows stream in.

    The drug-signal lookup is fixed beforehand (a static side of a
    stream-static join); counts, sums, maxima and the variance terms are
    streaming aggregate state, upserted per micro-batch.
    """
    table, ckpt = stream_paths(spark, "admission_exposure", out)
    rx = stream_table(spark, rx_folder, "prescriptions", pattern)
    exp = features.drug_exposure(features.prescription_signals(rx, lookup))
    q = (
        exp.writeStream.outputMode("update")
        .foreachBatch(lambda df, _id: upsert(df, table, EXPOSURE_KEYS))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return _result(spark, table, ["subject_id", "hadm_id", *features.EXPOSURE_COLS])


def _result(spark: SparkSession, table: str, cols: list[str]) -> DataFrame:
    df = read_or_none(spark, table)
    if df is None:
        raise RuntimeError(f"stream wrote no rows to {table}")
    return materialize(df.select(*cols))


def suspect_count_stream(spark: SparkSession, line_folder: str, out: str | None = None,
                         pattern: str | None = None) -> DataFrame:
    """Count primary-suspect drug lines per cleaned drug as extract lines stream in.

    Data lines whose file header is known are parsed (over-long lines skipped), the rest
    wait for their header. Headers, waiting lines and parsed suspect lines are each stored
    per batch, and a batch only reads what the batches before it left. So a batch that is
    replayed after a stop at any point writes the same folders again.
    """
    root_table, ckpt = stream_paths(spark, "suspect_counts", out)
    base = root_table.rsplit("/", 1)[0]
    headers_path, pending_path, facts_path = f"{base}/headers", f"{base}/pending", f"{base}/facts"
    lines = stream_table(spark, line_folder, "ae_extract_lines", pattern)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(extracts.matches_keyword("drug"))
        new_headers = batch.where(F.col("line_no") == 1).select("file_name", "line_no", "line")
        new_headers.write.mode("overwrite").parquet(f"{headers_path}/batch={batch_id}")
        heads = materialize(spark.read.parquet(headers_path).where(F.col("batch") <= batch_id).drop("batch").distinct())
        data = batch.where(F.col("line_no") > 1).select("file_name", "line_no", "line")
        pending = read_or_none(spark, f"{pending_path}/after={batch_id - 1}")
        data = materialize(data if pending is None else data.unionByName(pending))
        ready = data.join(heads.select("file_name"), "file_name", "left_semi")
        data.join(heads.select("file_name"), "file_name", "left_anti").write.mode("overwrite").parquet(f"{pending_path}/after={batch_id}")
        if not ready.isEmpty():
            parsed = extracts.parse_extract(ready.unionByName(heads), "drug", ["primaryid", "drugname", "role_cod"])
            sus = drug_safety.primary_suspects(parsed).select(
                normalize_term("drugname").alias("drugname"), "primaryid")
            facts = sus.groupBy("drugname", "primaryid").agg(F.count(F.lit(1)).alias("rows"))
            facts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(facts_path)

    q = lines.writeStream.foreachBatch(handle).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    run_available(q)
    facts = read_or_none(spark, facts_path)
    if facts is None:
        return spark.createDataFrame([], "drugname string, suspect_rows bigint, reports bigint")
    return facts.groupBy("drugname").agg(
        F.sum("rows").cast("bigint").alias("suspect_rows"),
        F.count_distinct("primaryid").alias("reports"),
    )


# ---------------------------------------------------------------- (spark, base) reports


def key_lab_latest_stream(spark: SparkSession, base: str) -> DataFrame:
    from medsafe.session import work_path

    return latest_lab_stream(spark, base, load(spark, base, "d_labitems"), work_path(spark, "key_lab_latest_stream"))


def admission_exposure_stream(spark: SparkSession, base: str) -> DataFrame:
    from medsafe.session import work_path

    lookup = materialize(drug_safety.drug_signal_lookup(drug_safety.drug_safety(spark, base)))
    return exposure_stream(spark, base, lookup, work_path(spark, "admission_exposure_stream"))


def suspect_drug_stream_counts(spark: SparkSession, base: str) -> DataFrame:
    from medsafe.session import work_path

    return suspect_count_stream(spark, base, work_path(spark, "suspect_drug_stream_counts"))
