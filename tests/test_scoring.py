"""Scoring-side steps: bands, age groups, request validation, documents, summaries, reports."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from medsafe.functions.risk import age_group, risk_category, risk_color, risk_message


def test_risk_bands(spark):
    df = spark.createDataFrame([(s,) for s in [0.2, 0.5, 0.85, 0.3, 0.7, None]], "s double")
    got = df.select(risk_category("s").alias("c")).select("c", risk_color("c").alias("k"), risk_message("c").alias("m")).collect()
    assert [r["c"] for r in got] == ["Low", "Moderate", "High", "Moderate", "High", None]
    assert got[0]["k"] == "#28a745" and got[5]["k"] == "#6c757d" and got[5]["m"] is None
    assert got[2]["m"] == "High risk! Immediate review and intervention recommended."


def test_age_groups(spark):
    df = spark.createDataFrame([(a,) for a in [25, 55, 75, 40, 60, None]], "a int")
    assert [r["g"] for r in df.select(age_group("a").alias("g")).collect()] == ["<40", "40-60", ">60", "40-60", "40-60", None]


def test_write_tables_round_trip(spark):
    from medsafe.sources.sinks import write_tables

    df = spark.createDataFrame([(1, "a", [1.0, 2.0]), (2, None, None)], "id long, s string, v array<double>")
    out = tempfile.mkdtemp(prefix="tables-")
    paths = write_tables({"t": df}, out, "csv")
    back = spark.read.option("header", True).csv(paths["t"]).orderBy("id").collect()
    assert [(r["id"], r["s"], r["v"]) for r in back] == [("1", "a", "[1.0,2.0]"), ("2", None, None)]


def test_conform_and_fill(spark):
    from medsafe.functions.text import clean_column_names, conform_columns, fill_counts

    df = spark.createDataFrame([(1, None)], "`Safety report id` long, `Drug count` long")
    clean = clean_column_names(df)
    assert clean.columns == ["safety_report_id", "drug_count"]
    conf = conform_columns(clean, [("safety_report_id", "string"), ("drugs", "bigint"), ("sex", "string")], {"drug_count": "drugs"})
    assert conf.columns == ["safety_report_id", "drugs", "sex"]
    assert fill_counts(conf, ["drugs"]).first()["drugs"] == 0
    with pytest.raises(ValueError):
        clean_column_names(spark.createDataFrame([(1, 2)], "`A b` long, `a_b` long"))
