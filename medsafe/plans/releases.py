"""Adverse-event reports over several releases: one current report per case, and signals per quarter.

Later releases repeat and correct earlier reports, under headers that change. Rows are
always matched within their own release, which is the quarter in the file's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medsafe.plans.drug_safety import Extracts, drug_safety_summary
from medsafe.session import work_path
from medsafe.sources.extracts import release_quarter
from medsafe.sources.tables import load

#: Extracts whose rows belong to a report.
CHILDREN = ["drug", "reac", "indi", "outc", "ther"]


class ReleaseExtracts(Extracts):
    """Extract tables of several releases with the ``quarter`` of each row, empty where the file name has none."""

    def kind(self, keyword: str, columns: list[str]) -> DataFrame:
        return super().kind(keyword, columns).withColumn("quarter", F.coalesce(release_quarter(), F.lit("")))


def version_rank(version: Column) -> Column:
    """Orders whole numbers of any length by value; anything else comes first, and equal."""
    digits = F.regexp_replace(version, "^0+", "")
    return F.when(version.rlike(r"\A[0-9]+\z"), F.struct(F.length(digits).alias("digits"), digits.alias("number")))


def current_reports(ex: ReleaseExtracts) -> DataFrame:
    """One row per case: its latest version, from the latest release that delivers it.

    ``versions`` counts the different reports of the case, ``deliveries`` all its rows. Reports are
    reduced per version first, so a case delivered very often doesn't fill one task.
    """
    fields = ["primaryid", "caseid", "caseversion", "event_dt", "sex", "gndr_cod", "reporter_country"]
    with_sex = [f for f, names in ex.names("demo").items() if "sex" in names]
    demo = ex.kind("demo", fields).where("caseid is not null")
    chosen = F.struct(
        version_rank(F.col("caseversion")).alias("version"), "quarter", "file_name", "line_no", "primaryid", "caseversion", "event_dt",
        F.when(F.col("file_name").isin(with_sex), F.col("sex")).otherwise(F.col("gndr_cod")).alias("sex"), "reporter_country",
    )
    reports = demo.groupBy("caseid", "primaryid").agg(F.max(chosen).alias("last"), F.count(F.lit(1)).alias("n"))
    cases = reports.groupBy("caseid").agg(F.max("last").alias("last"), F.count("primaryid").alias("versions"), F.sum("n").alias("deliveries"))
    return cases.select(
        "caseid", "last.primaryid", "last.caseversion", "last.quarter", "last.event_dt", "last.sex", "last.reporter_country",
        "versions", "deliveries",
    )


def release_merge_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the current report of each case and the rows that belong to it; return the reports.

    Drug, reaction, indication, outcome and therapy rows come from the release of the
    chosen report only, so a report delivered twice isn't counted twice.
    """
    out = out_dir or work_path(spark, "current_reports")
    ex = ReleaseExtracts(load(spark, base, "ae_release_lines"))
    current_reports(ex).write.mode("overwrite").parquet(f"{out}/reports")
    reports = spark.read.parquet(f"{out}/reports")
    chosen = reports.where("primaryid is not null").select("primaryid", "quarter").distinct()
    for kind in CHILDREN:
        names = dict.fromkeys(["primaryid", *(n for header in ex.names(kind).values() for n in header)])
        rows = ex.kind(kind, list(names)).join(chosen, ["primaryid", "quarter"], "left_semi")
        rows.write.mode("overwrite").parquet(f"{out}/{kind}")
    return reports.withColumn("quarter", F.expr("nullif(quarter, '')"))


def drug_safety_by_quarter(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the drug safety summary of each release, computed from its own rows alone."""
    out = out_dir or work_path(spark, "drug_safety_by_quarter")
    summary = drug_safety_summary(ReleaseExtracts(load(spark, base, "ae_release_lines")), by=["quarter"])
    summary.withColumn("quarter", F.expr("nullif(quarter, '')")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
