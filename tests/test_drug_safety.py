"""Drug safety steps against their literal reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medsafe.plans import drug_safety as ds
from medsafe.plans import drug_safety_sql as sql
from medsafe.sources import extracts
from tests.compare import assert_same

CASES = [
    (ds.extract_file_discovery, sql.EXTRACT_FILE_DISCOVERY_SQL),
    (ds.extract_ingest_audit, sql.EXTRACT_INGEST_AUDIT_SQL),
    (ds.drug_extract_rows, sql.DRUG_EXTRACT_ROWS_SQL),
    (ds.primary_suspect_drugs, sql.PRIMARY_SUSPECT_DRUGS_SQL),
    (ds.distinct_indication_pairs, sql.DISTINCT_INDICATIONS_SQL),
    (ds.first_demographics_per_report, sql.FIRST_DEMOGRAPHICS_SQL),
    (ds.suspect_reaction_pairs, sql.DRUG_REACTION_PAIRS_SQL),
    (ds.assembled_case_rows, sql.ASSEMBLED_CASE_ROWS_SQL),
    (ds.drug_leading_indications, sql.LEADING_INDICATIONS_SQL),
    (ds.drug_safety, sql.DRUG_SAFETY_SUMMARY_SQL),
    (ds.top_adverse_event_drugs, sql.TOP_ADVERSE_EVENT_DRUGS_SQL),
    (ds.drug_catalog_report, sql.DRUG_CATALOG_SQL),
    (ds.drug_signal_lookup_report, sql.DRUG_SIGNAL_LOOKUP_SQL),
]


@pytest.mark.parametrize("query,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, query, oracle):
    folder, duck = dataset
    assert_same(query(spark, folder), duck.sql(oracle))


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, ln) for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_parse_pads_skips_and_nulls(spark):
    bom = "﻿"
    lines = _lines(spark, {"x/DRUG1.txt": [bom + "primaryid $drugname$role_cod", '1$"a$PS', "2$b", "3$c$PS$x", "4$NA$PS", ""]})
    got = {r["line_no"]: r for r in extracts.parse_extract(lines, "drug").collect()}
    assert set(got) == {2, 3, 5}
    assert got[2]["drugname"] == '"a' and got[2]["role_cod"] == "PS"
    assert got[3]["drugname"] == "b" and got[3]["role_cod"] is None
    assert got[5]["drugname"] is None


def test_fan_out_counts_and_death_share(spark):
    files = {
        "q/DRUG.txt": ["primaryid$drugname$role_cod", "1$Alpha$PS", "2$ alpha $ps"],
        "q/REAC.txt": ["primaryid$pt", "1$r1", "1$r2", "2$r1", "2$r3"],
        "q/INDI.txt": ["primaryid$indi_pt", "1$i1", "1$i2", "1$i1"],
        "q/OUTC.txt": ["primaryid$outc_code", "1$DE", "1$HO"],
    }
    ex = ds.Extracts(_lines(spark, files))
    r = ds.drug_safety_summary(ex).collect()
    assert len(r) == 1
    row = r[0]
    # Report 1: 2 reactions x 2 indications x 2 outcomes = 8; report 2: 2 rows.
    assert row["drugname"] == "ALPHA" and row["ADR_Count"] == 10
    assert row["Severe_Outcome_Rate"] == pytest.approx(0.4)
    assert row["ADR_Rate"] == pytest.approx(1.0)
    assert row["indi_pt"] == "I1, I2"


def test_missing_child_extract_is_empty(spark):
    files = {"q/DRUG.txt": ["primaryid$drugname$role_cod", "1$Alpha$PS"], "q/REAC.txt": ["primaryid$pt", "1$r1"]}
    r = ds.drug_safety_summary(ds.Extracts(_lines(spark, files))).collect()
    assert [(x["drugname"], x["ADR_Count"], x["indi_pt"], x["Severe_Outcome_Rate"]) for x in r] == [("ALPHA", 1, "", 0.0)]


def test_summary_same_after_repartition(spark, dataset):
    folder, _ = dataset
    lines = spark.read.parquet(f"{folder}/ae_extract_lines.parquet")
    a = ds.drug_safety_summary(ds.Extracts(lines)).orderBy("drugname").collect()
    b = ds.drug_safety_summary(ds.Extracts(lines.repartition(7, F.rand(3)))).orderBy("drugname").collect()
    assert a == b
