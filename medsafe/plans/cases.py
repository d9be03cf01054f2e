"""Case-report seriousness dataset: labelled reports with categorical and count features.

Drug and reaction rows are aggregated per report before joining, so each
report joins to one row of each; repeated report rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medsafe.functions.ages import age_in_years
from medsafe.functions.text import clean_column_names
from medsafe.session import work_path
from medsafe.sources.tables import load

CATEGORICAL = [
    "report_type", "age_group", "sex", "pregnant", "lactating", "drug_role", "drug_name",
    "reaction_event", "outcome", "reporter_country",
]
DRUG_COUNTS = ["drug_total_count", "drug_unique_whodrug", "suspect_drug_count"]
REACTION_COUNTS = ["reaction_total_count", "unique_pt_count", "serious_reaction_count"]
COUNTS = DRUG_COUNTS + REACTION_COUNTS
NUMERIC = ["age_onset_years", "body_weight"] + COUNTS
LABEL = "target_serious"


def label_serious(reports: DataFrame) -> DataFrame:
    """Reports whose ``serious`` is exactly Yes or No, with target 1 or 0."""
    return reports.where(F.col("serious").isin("Yes", "No")).withColumn(
        LABEL, F.when(F.col("serious") == "Yes", 1).otherwise(0).cast("int")
    )


def report_drug_counts(drugs: DataFrame) -> DataFrame:
    """Per report: drug rows, distinct drug names, rows whose role contains 'suspect'."""
    return drugs.where(F.col("safety_report_id").isNotNull()).groupBy("safety_report_id").agg(
        F.count(F.lit(1)).alias("drug_total_count"),
        F.count_distinct("drug_name").alias("drug_unique_whodrug"),
        F.count_if(F.lower("drug_role").contains("suspect")).alias("suspect_drug_count"),
    )


def report_reaction_counts(reactions: DataFrame) -> DataFrame:
    """Per report: reaction rows, distinct terms, rows marked exactly 'Yes' serious."""
    return reactions.where(F.col("safety_report_id").isNotNull()).groupBy("safety_report_id").agg(
        F.count(F.lit(1)).alias("reaction_total_count"),
        F.count_distinct("pt").alias("unique_pt_count"),
        F.count_if(F.col("serious") == "Yes").alias("serious_reaction_count"),
    )


def case_features(reports: DataFrame, drugs: DataFrame, reactions: DataFrame, keep: list[str] = []) -> DataFrame:
    """One row per labelled report: 10 categories, 8 numbers and the target."""
    lab = label_serious(reports)
    joined = (
        lab.join(report_drug_counts(drugs), "safety_report_id", "left")
        .join(report_reaction_counts(reactions), "safety_report_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "safety_report_id",
        *CATEGORICAL,
        age_in_years("age_at_onset").alias("age_onset_years"),
        F.col("body_weight_kg").cast("double").alias("body_weight"),
        *[F.coalesce(c, zero).alias(c) for c in COUNTS],
        LABEL,
        *keep,
    )


def share_score(df: DataFrame) -> DataFrame:
    """A model-free score: the share of a report's reactions marked serious (0 without any)."""
    return df.withColumn(
        "score",
        F.when(F.col("reaction_total_count") > 0, F.col("serious_reaction_count") / F.col("reaction_total_count"))
        .otherwise(F.lit(0.0))
        .cast("double"),
    )


# Splits by the date a report was received.
VALIDATION_FROM, TEST_FROM = "2023-09-01", "2024-01-01"


def date_split(date_col: str = "date_received") -> F.Column:
    d = F.col(date_col)
    return (
        F.when(d >= F.lit(TEST_FROM).cast("date"), "test")
        .when(d >= F.lit(VALIDATION_FROM).cast("date"), "validation")
        .when(d.isNotNull(), "train")
    )


class CaseTables:
    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def t(self, name: str) -> DataFrame:
        return load(self.spark, self.base, name)

    def dataset(self, keep: list[str] = []) -> DataFrame:
        return case_features(self.t("case_reports"), self.t("case_drugs"), self.t("case_reactions"), keep)

    def scored(self) -> DataFrame:
        """Dataset rows with the share score, the label and a received-date split."""
        ds = self.dataset(["date_received"])
        return share_score(ds).withColumn("split", date_split()).withColumnRenamed(LABEL, "label")


# ---------------------------------------------------------------- (spark, base) reports


def conform_case_sheet(df: DataFrame) -> DataFrame:
    """Rename exported sheet columns to clean identifiers; values unchanged."""
    return clean_column_names(df)


def serious_case_labels(spark: SparkSession, base: str) -> DataFrame:
    return label_serious(load(spark, base, "case_reports")).select("safety_report_id", "serious", LABEL)


def case_onset_age_years(spark: SparkSession, base: str) -> DataFrame:
    r = load(spark, base, "case_reports")
    return r.select("safety_report_id", "age_at_onset", age_in_years("age_at_onset").alias("age_onset_years"))


def report_drug_counts_report(spark: SparkSession, base: str) -> DataFrame:
    return report_drug_counts(load(spark, base, "case_drugs"))


def report_reaction_counts_report(spark: SparkSession, base: str) -> DataFrame:
    return report_reaction_counts(load(spark, base, "case_reactions"))


def seriousness_dataset(spark: SparkSession, base: str) -> DataFrame:
    return CaseTables(spark, base).dataset()


def seriousness_dataset_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table and the label table; return the full dataset."""
    out = out_dir or work_path(spark, "seriousness_dataset")
    ds = seriousness_dataset(spark, base)
    ds.write.mode("overwrite").parquet(f"{out}/dataset")
    d = spark.read.parquet(f"{out}/dataset")
    d.drop(LABEL).write.mode("overwrite").parquet(f"{out}/features")
    d.select("safety_report_id", LABEL).write.mode("overwrite").parquet(f"{out}/labels")
    return d
