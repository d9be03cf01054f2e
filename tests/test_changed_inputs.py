"""Results follow their inputs, and edge cases keep the columns and neighbours they must have."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from medsafe.functions.time import parse_timestamps
from medsafe.operators.oversampling import nearest_vectors
from medsafe.plans import features, models
from medsafe.session import session_memo
from medsafe.sources.sinks import write_tables
from medsafe.sources.tables import check_inputs, load, require_inputs
from medsafe.streaming import jobs


def test_reused_table_follows_a_changed_release(spark):
    base = tempfile.mkdtemp(prefix="release-")
    for n in (3, 5):
        spark.range(n).write.mode("overwrite").parquet(f"{base}/t.parquet")
        assert session_memo(spark, "rows", base, lambda: spark.read.parquet(f"{base}/t.parquet")).count() == n


@pytest.mark.parametrize("points", [[(0.0,) * 6] + [(1.0,) * 6] * 6, [(float(i),) * 6 for i in range(12)]])
def test_every_vector_has_five_nearest_neighbours(spark, points):
    counts = defaultdict(int)
    for p in points:
        counts[p] += 1
    feats = [f"f{i}" for i in range(6)]
    rows = [(i + 1, m, *p) for i, (p, m) in enumerate(sorted(counts.items()))]
    found = nearest_vectors(spark.createDataFrame(rows, ["vid", "m", *feats]), feats, 5).collect()
    assert len(found) == len(rows)
    for r in found:
        x = rows[r["vid"] - 1][2:]
        others = list(points)
        others.remove(x)
        distance = lambda y: sum((a - b) ** 2 for a, b in zip(x, y, strict=True))
        assert sorted(map(distance, r["neighbours"])) == pytest.approx(sorted(map(distance, others))[:5])


def test_unseen_category_has_no_indicator(spark, dataset):
    split = models.SeriousnessModel(spark, dataset[0]).split()
    odd = split.limit(1).withColumns({"sex": F.lit("never seen"), "split": F.lit("validation"), "safety_report_id": F.lit("odd")})
    row = models.one_hot_categories(split.unionByName(odd)).where("safety_report_id = 'odd'").first()
    assert not row["sex__oh"].toArray().any()


def test_lab_columns_without_values_stay(spark, dataset):
    tables = features.PatientTables(spark, dataset[0])
    labs = load(spark, dataset[0], "labevents").withColumn("valuenum", F.when(F.col("itemid") != 50912, F.col("valuenum")))
    whole = tables.t
    tables.t = lambda name: labs if name == "labevents" else whole(name)
    assert tables.lab_flags().columns == ["subject_id", "flag_lab_creatinine", "flag_lab_hemoglobin", "flag_lab_platelet_count"]
    assert tables.lab_flags().agg(F.sum("flag_lab_creatinine")).first()[0] == 0


def test_text_keeps_white_space_and_fractions(spark):
    df = spark.createDataFrame([(" a ", "2024-01-02 03:04:05.123456"), ("b", "2024-01-02 03:04:05")], "s string, t string")
    out = tempfile.mkdtemp(prefix="text-")
    back = spark.read.option("header", True).csv(write_tables({"x": df}, out)["x"])
    got = {r["s"]: r["t"] for r in parse_timestamps(back, ["t"]).collect()}
    assert got == {" a ": dt.datetime(2024, 1, 2, 3, 4, 5, 123456), "b": dt.datetime(2024, 1, 2, 3, 4, 5)}


def test_missing_inputs_are_named_together(spark):
    base = tempfile.mkdtemp(prefix="inputs-")
    spark.range(0).write.parquet(f"{base}/empty.parquet")
    assert dict(map(tuple, check_inputs(spark, base, ["a", "empty", "b"]).collect())) == {"a": False, "empty": True, "b": False}
    with pytest.raises(FileNotFoundError, match="a, b"):
        require_inputs(spark, base, ["a", "empty", "b"])


def test_peak_drugs_match_a_count_at_every_start(spark, dataset):
    rows = load(spark, dataset[0], "prescriptions").select("subject_id", "hadm_id", "drug", "starttime", "stoptime").collect()
    by = defaultdict(list)
    for s, h, d, a, b in rows:
        by[s, h]
        if d is not None and a is not None and b is not None and b > a:
            by[s, h].append((d.strip().upper(), a, b))
    want = {}
    for k, own in by.items():
        n, at = max(((len({d for d, a, b in own if a <= t < b}), -t.timestamp(), t) for _, t, _ in own), default=(0, 0, None))[::2]
        want[k] = (n, at)
    got = {(r["subject_id"], r["hadm_id"]): (r["peak_drugs"], r["peak_start"]) for r in features.peak_concurrent_drugs(spark, dataset[0]).collect()}
    assert got == want


def test_replayed_batch_counts_once(spark):
    """Made-up extract lines; a second stream over the same work folder replays its first batch."""
    lines = [("a/DRUG24Q1.txt", 1, "primaryid$drugname$role_cod"), ("a/DRUG24Q1.txt", 2, "7$x$PS"), ("a/DRUG24Q1.txt", 3, "8$x$PS")]
    arrive, out = tempfile.mkdtemp(prefix="arrive-"), tempfile.mkdtemp(prefix="out-")
    spark.createDataFrame(lines, "file_name string, line_no long, line string").coalesce(1).write.parquet(f"{arrive}/in")
    for run in ("first", "second"):
        original = jobs.stream_paths
        jobs.stream_paths = lambda s, n, o: (f"{out}/table", f"{out}/checkpoint-{run}")  # a lost checkpoint restarts at batch 0
        try:
            got = jobs.suspect_count_stream(spark, f"{arrive}/in", out, "*.parquet").collect()
        finally:
            jobs.stream_paths = original
        assert [tuple(r) for r in got] == [("X", 2, 2)]
