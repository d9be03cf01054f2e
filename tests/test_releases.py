"""Reports over several releases: current versions, summaries per quarter, and pair signals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medsafe.plans import drug_safety_sql, releases, releases_sql, signals
from medsafe.plans.drug_safety import Extracts
from medsafe.sources.extracts import release_quarter
from tests.compare import assert_same, rows_of


def test_current_reports_match_reference_sql(spark, dataset, tmp_path):
    folder, duck = dataset
    out = str(tmp_path / "merged")
    got = releases.release_merge_job(spark, folder, out)
    assert_same(got, duck.sql(releases_sql.CURRENT_REPORTS_SQL))
    chosen = {(r["primaryid"], r["quarter"] or "") for r in got.collect()}
    for kind in releases.CHILDREN:
        rows = spark.read.parquet(f"{out}/{kind}")
        assert {(r["primaryid"], r["quarter"]) for r in rows.select("primaryid", "quarter").distinct().collect()} <= chosen
        assert rows.count() > 0


def test_each_quarter_is_summarised_alone(spark, dataset, tmp_path):
    folder, duck = dataset
    got = releases.drug_safety_by_quarter(spark, folder, str(tmp_path / "quarters"))
    quarters = [r[0] for r in got.select("quarter").distinct().orderBy("quarter").collect()]
    assert quarters == ["23Q1", "23Q2", "23Q3", "23Q4", "24Q1", "24Q2"]
    for q in quarters:
        alone = f"(SELECT * FROM ae_release_lines WHERE contains(upper(file_name), '{q}'))"
        assert_same(got.where(F.col("quarter") == q).drop("quarter"), duck.sql(drug_safety_sql.DRUG_SAFETY_SUMMARY_SQL.replace("ae_extract_lines", alone)))


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_versions_rank_as_numbers_and_null_last(spark):
    """Made-up releases with versions that rank wrongly as text, and a file without a quarter."""
    files = {
        "a/DEMO23Q1.txt": ["primaryid$caseid$caseversion$gndr_cod", "19$1$9$F", "2x$2$x$M", "3$3$$M", "5$5$7$F"],
        "a/demo_24q1.TXT": ["caseversion$caseid$primaryid$sex", "10$1$110$", "009$1$19$M", "$2$20$F", "7$5$5$M"],
        "a/DEMO.txt": ["primaryid$caseid$caseversion$sex", "31$3$$U", "50$5$7$U", "9$NA$1$F"],
    }
    for order in (list(files), list(files)[::-1]):
        got = {r["caseid"]: r for r in releases.current_reports(releases.ReleaseExtracts(_lines(spark, {f: files[f] for f in order}))).collect()}
        assert set(got) == {"1", "2", "3", "5"}
        assert (got["1"]["primaryid"], got["1"]["sex"], got["1"]["versions"], got["1"]["deliveries"]) == ("110", None, 2, 3)
        assert (got["2"]["primaryid"], got["2"]["quarter"], got["2"]["sex"]) == ("20", "24Q1", "F")
        assert (got["3"]["primaryid"], got["3"]["quarter"], got["3"]["sex"]) == ("3", "23Q1", "M")
        assert (got["5"]["primaryid"], got["5"]["quarter"], got["5"]["versions"]) == ("5", "24Q1", 2)


@pytest.mark.parametrize(("name", "quarter"), [("x23Q1/DRUG123q4b.txt", "23Q4"), ("23Q1/DRUG.txt", None), ("DRUG23Q5_24Q2.txt", "24Q2")])
def test_quarter_of_a_file(spark, name, quarter):
    assert spark.range(1).select(release_quarter(F.lit(name))).first()[0] == quarter


def test_pair_signals_match_reference_sql(spark, dataset, tmp_path):
    folder, duck = dataset
    got = signals.adverse_event_signal_job(spark, folder, str(tmp_path / "signals"))
    assert_same(got, duck.sql(drug_safety_sql.ADVERSE_EVENT_SIGNAL_SQL))


def test_repeated_lines_case_and_space_change_nothing(spark):
    """Made-up reports: the second release repeats the first one's lines with other letters and spaces."""
    drug = ["primaryid$drugname$role_cod", "1$aspirin$PS", "2$aspirin$PS", "2$other$PS", "3$other$PS", "4$lonely$PS", "5$other$SS"]
    reac = ["primaryid$pt", "1$Rash", "2$Rash", "2$Pain", "3$Pain", "5$Rash"]
    plain = signals.pair_signals(Extracts(_lines(spark, {"DRUG.txt": drug, "REAC.txt": reac}))).toPandas()
    noisy = [line.replace("aspirin", " ASPIRIN ") for line in drug[1:]]
    again = signals.pair_signals(Extracts(_lines(spark, {"DRUG.txt": drug + noisy, "REAC.txt": reac + [line.upper() for line in reac[1:]]}))).toPandas()
    assert len(plain) == 4 and rows_of(plain, list(plain.columns)) == rows_of(again, list(plain.columns))
    assert set(plain["n_reports"]) == {3} and plain["prr"].isna().sum() < 4
