"""Streaming jobs: files arriving one by one give the batch answer; a restart adds nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from medsafe.plans import drug_safety as ds
from medsafe.plans import features as fe
from medsafe.sources.tables import load
from medsafe.streaming import jobs


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def _split_into_files(df, folder, name, parts, order):
    """Write ``df`` as ``parts`` Parquet files named like the table, in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp{p}")
        src = [f for f in os.listdir(f"{folder}/_tmp{p}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_tmp{p}/{src}", f"{folder}/{name}-{p:03d}.parquet")


def test_latest_labs_stream_in_storage_order_matches_batch(spark, dataset):
    folder, _ = dataset
    labs = load(spark, folder, "labevents")
    arrive = tempfile.mkdtemp(prefix="labs-arrive-")
    # Storage order: late results arrive in later files.
    _split_into_files(labs, arrive, "labevents", 4, [F.col("storetime").asc_nulls_last(), "labevent_id"])
    out = tempfile.mkdtemp(prefix="labs-out-")
    items = load(spark, folder, "d_labitems")
    got = jobs.latest_lab_stream(spark, arrive, items, out, "labevents-*.parquet")
    assert _rows(got) == _rows(fe.latest_lab_values(spark, folder))
    again = jobs.latest_lab_stream(spark, arrive, items, out, "labevents-*.parquet")  # restart: nothing new
    assert _rows(again) == _rows(got)


def test_exposure_stream_matches_batch_and_survives_restart(spark, dataset):
    folder, _ = dataset
    rx = load(spark, folder, "prescriptions")
    arrive = tempfile.mkdtemp(prefix="rx-arrive-")
    _split_into_files(rx, arrive, "prescriptions", 3, ["starttime", "subject_id", "hadm_id", "drug"])
    out = tempfile.mkdtemp(prefix="rx-out-")
    lookup = ds.drug_signal_lookup(ds.drug_safety(spark, folder))
    got = jobs.exposure_stream(spark, arrive, lookup, out, "prescriptions-*.parquet")
    assert _rows(got) == _rows(fe.drug_exposure_report(spark, folder))
    again = jobs.exposure_stream(spark, arrive, lookup, out, "prescriptions-*.parquet")
    assert _rows(again) == _rows(got)


def test_suspect_counts_wait_for_headers(spark, dataset):
    folder, _ = dataset
    lines = load(spark, folder, "ae_extract_lines")
    arrive = tempfile.mkdtemp(prefix="lines-arrive-")
    # Data lines of each file arrive before its header line.
    _split_into_files(lines, arrive, "ae_extract_lines", 3, [(F.col("line_no") == 1).asc(), "file_name", "line_no"])
    out = tempfile.mkdtemp(prefix="lines-out-")
    got = jobs.suspect_count_stream(spark, arrive, out, "ae_extract_lines-*.parquet")
    ex = ds.Extracts(lines)
    ref = ds.primary_suspects(ex.drug()).groupBy(ds.normalize_term("drugname").alias("drugname")).agg(
        F.count(F.lit(1)).alias("suspect_rows"), F.count_distinct("primaryid").alias("reports"))
    assert _rows(got) == _rows(ref)
    assert _rows(jobs.suspect_count_stream(spark, arrive, out, "ae_extract_lines-*.parquet")) == _rows(ref)


def _stored_as_folders(spark, folder, *names):
    stored = tempfile.mkdtemp(prefix="stored-")
    for name in names:
        load(spark, folder, name).repartition(3).write.parquet(f"{stored}/{name}.parquet")
    return stored


def test_prescriptions_and_extracts_stored_as_folders_are_streamed(spark, dataset):
    folder, _ = dataset
    stored = _stored_as_folders(spark, folder, "prescriptions", "ae_extract_lines")
    assert _rows(jobs.admission_exposure_stream(spark, stored)) == _rows(fe.drug_exposure_report(spark, folder))
    assert _rows(jobs.suspect_drug_stream_counts(spark, stored)) == _rows(jobs.suspect_drug_stream_counts(spark, folder))


def test_labs_stored_as_a_folder_are_streamed(spark, dataset):
    folder, _ = dataset
    stored = _stored_as_folders(spark, folder, "labevents", "d_labitems")
    assert _rows(jobs.key_lab_latest_stream(spark, stored)) == _rows(fe.latest_lab_values(spark, folder))
