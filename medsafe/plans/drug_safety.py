"""Drug safety signals from adverse-event extracts.

Per cleaned primary-suspect drug: how many adverse-event case rows it has once a
report's reactions, indications, outcomes and therapies are crossed (the
"fanned-out" count), which share of those rows carry a death outcome, its share
of all rows, and its first three indications.

The fan-out is never materialised for the summary: each report contributes
``r * i * o * t`` rows per suspect drug line (reactions times distinct
indications, outcomes and therapies, each at least 1), so the job aggregates
per-report factors keyed by ``primaryid`` and joins them to the drug lines.
That keeps the shuffle linear in the input even when one report or one drug is
hot; the literal fan-out is still available as ``assembled_case_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medsafe.functions.text import normalize_key, normalize_term
from medsafe.session import work_path
from medsafe.sources import extracts
from medsafe.sources.tables import load

# Outcome codes that count as severe (death).
SEVERE_OUTCOMES = ["DE"]
# Column lists the drug safety steps read from each extract kind.
DRUG_COLS = ["primaryid", "caseid", "drug_seq", "role_cod", "drugname", "prod_ai", "route", "dose_vbm"]


class Extracts:
    """The parsed extract tables of one release, parsed lazily and once each."""

    def __init__(self, lines: DataFrame):
        self.lines = lines
        self._cache: dict[str, DataFrame] = {}
        self._headers: list | None = None

    def headers(self) -> list:
        if self._headers is None:
            self._headers = extracts.collect_headers(self.lines)
        return self._headers

    def kind(self, keyword: str, columns: list[str]) -> DataFrame:
        """Parsed rows of one kind with the given fields (null where a header lacks one).

        A kind with no file parses to an empty table, so a missing child extract
        simply contributes nothing.
        """
        key = keyword + ":" + ",".join(columns)
        if key not in self._cache:
            self._cache[key] = extracts.parse_extract(self.lines, keyword, columns, self.headers())
        return self._cache[key]

    def names(self, keyword: str) -> dict[str, list[str]]:
        """The header of each file of one kind."""
        return {f: names for f, names in self.headers() if extracts.has_keyword(keyword, f)}

    def drug(self) -> DataFrame:
        return self.kind("drug", DRUG_COLS)

    def reac(self) -> DataFrame:
        return self.kind("reac", ["primaryid", "pt"])

    def indi(self) -> DataFrame:
        return self.kind("indi", ["primaryid", "indi_pt"])

    def outc(self) -> DataFrame:
        return self.kind("outc", ["primaryid", "outc_code"])

    def ther(self) -> DataFrame:
        return self.kind("ther", ["primaryid", "start_dt", "end_dt"])

    def demo(self) -> DataFrame:
        return self.kind("demo", ["primaryid", "age", "age_cod", "gndr_cod", "reporter_country"])


# ---------------------------------------------------------------- row-level steps


def primary_suspects(drug: DataFrame) -> DataFrame:
    """Drug rows naming a drug whose role, upper-cased but not trimmed, is ``PS``."""
    return drug.where(F.col("drugname").isNotNull() & (F.upper("role_cod") == "PS"))


def distinct_indications(indi: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct raw (primaryid, indi_pt) pairs with the earliest line holding each."""
    return indi.groupBy(*by, "primaryid", "indi_pt").agg(
        F.min(F.struct("file_name", "line_no")).alias("first")
    ).select(
        *by,
        "primaryid",
        "indi_pt",
        F.col("first.file_name").alias("first_file_name"),
        F.col("first.line_no").alias("first_line_no"),
    )


def first_demographics(demo: DataFrame) -> DataFrame:
    """First demographics line of each report in (file_name, line_no) order."""
    fields = ["age", "age_cod", "gndr_cod", "reporter_country"]
    return (
        demo.where(F.col("primaryid").isNotNull())
        .groupBy("primaryid")
        .agg(F.min(F.struct("file_name", "line_no", *fields)).alias("first"))
        .select("primaryid", *[F.col(f"first.{f}").alias(f) for f in fields])
    )


def drug_reaction_pairs(suspects: DataFrame, reac: DataFrame) -> DataFrame:
    """Every suspect drug row with every reaction (non-null pt) of its report."""
    r = reac.where(F.col("pt").isNotNull()).select("primaryid", "pt")
    return suspects.select("primaryid", "drugname", "role_cod").join(r, "primaryid")


def assemble_cases(ex: Extracts) -> DataFrame:
    """The literal fan-out: pairs x indications x outcomes x therapies, plus demographics."""
    pairs = drug_reaction_pairs(primary_suspects(ex.drug()), ex.reac())
    indi = ex.indi().select("primaryid", "indi_pt").distinct()
    outc = ex.outc().select("primaryid", "outc_code").distinct()
    ther = ex.ther().select("primaryid", "start_dt", "end_dt").distinct()
    rows = (
        pairs.join(indi, "primaryid", "left")
        .join(outc, "primaryid", "left")
        .join(first_demographics(ex.demo()), "primaryid", "left")
        .join(ther, "primaryid", "left")
    )
    return rows.select(
        "primaryid",
        normalize_term("drugname").alias("drugname"),
        normalize_term("pt").alias("pt"),
        normalize_term("indi_pt").alias("indi_pt"),
        "outc_code",
        "age",
        "age_cod",
        "gndr_cod",
        normalize_term("reporter_country").alias("reporter_country"),
        "start_dt",
        "end_dt",
    )


# ------------------------------------------------------------- summary (no fan-out)


def report_factors(ex: Extracts, severe_codes: list[str] = SEVERE_OUTCOMES, by: Sequence[str] = ()) -> DataFrame:
    """Per report: reactions r, distinct indications i, outcomes o, therapies t, severe d.

    Only reports with at least one reaction appear; i, o, t are at least 1.
    """
    pid, report = F.col("primaryid"), [*by, "primaryid"]
    r = ex.reac().where(pid.isNotNull() & F.col("pt").isNotNull()).groupBy(*report).agg(
        F.count(F.lit(1)).alias("r")
    )
    i = (
        ex.indi().where(pid.isNotNull()).select(*report, "indi_pt").distinct()
        .groupBy(*report).agg(F.count(F.lit(1)).alias("i"))
    )
    o = (
        ex.outc().where(pid.isNotNull()).select(*report, "outc_code").distinct()
        .groupBy(*report)
        .agg(
            F.count(F.lit(1)).alias("o"),
            F.count_if(F.col("outc_code").isin(severe_codes)).alias("d"),
        )
    )
    t = (
        ex.ther().where(pid.isNotNull()).select(*report, "start_dt", "end_dt").distinct()
        .groupBy(*report).agg(F.count(F.lit(1)).alias("t"))
    )
    one = F.lit(1).cast("bigint")
    return (
        r.join(i, report, "left")
        .join(o, report, "left")
        .join(t, report, "left")
        .select(
            *report,
            "r",
            F.greatest(F.coalesce("i", one), one).alias("i"),
            F.greatest(F.coalesce("o", one), one).alias("o"),
            F.coalesce("d", F.lit(0).cast("bigint")).alias("d"),
            F.greatest(F.coalesce("t", one), one).alias("t"),
        )
    )


def leading_indications(ex: Extracts, n: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Per cleaned drug, its first ``n`` distinct cleaned indications in order of first appearance.

    A case row is ordered by its drug line, then reaction line, then the
    indication pair's first line. For a fixed drug line the reaction part is the
    same for every indication, so an indication's first appearance for a drug is
    the smallest (drug line, indication first line) over the drug's lines whose
    report has a reaction.
    """
    pid, report = F.col("primaryid"), [*by, "primaryid"]
    with_reaction = (
        ex.reac().where(pid.isNotNull() & F.col("pt").isNotNull()).select(*report).distinct()
    )
    ind = (
        distinct_indications(ex.indi().where(pid.isNotNull()), by)
        .withColumn("ind", normalize_term("indi_pt"))
        .where(F.col("ind").isNotNull())
        .groupBy(*report, "ind")
        .agg(F.min(F.struct("first_file_name", "first_line_no")).alias("ik"))
    )
    drugs = (
        primary_suspects(ex.drug())
        .join(with_reaction, report, "left_semi")
        .select(*report, normalize_term("drugname").alias("drugname"), "file_name", "line_no")
    )
    firsts = (
        drugs.join(ind, report)
        .groupBy(*by, "drugname", "ind")
        .agg(F.min(F.struct("file_name", "line_no", "ik")).alias("k"))
    )
    w = Window.partitionBy(*by, "drugname").orderBy("k")
    top = firsts.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
    return top.groupBy(*by, "drugname").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("pos", "ind"))), lambda s: s["ind"]),
            ", ",
        ).alias("indi_pt")
    )


def drug_safety_summary(ex: Extracts, severe_codes: list[str] = SEVERE_OUTCOMES, by: Sequence[str] = ()) -> DataFrame:
    """Per cleaned suspect drug: ADR_Count, indi_pt, Severe_Outcome_Rate, ADR_Rate.

    With ``by``, columns that every extract table has, each of their values is summarised alone.
    """
    factors = report_factors(ex, severe_codes, by)
    suspects = primary_suspects(ex.drug()).where(F.col("primaryid").isNotNull())
    counts = (
        suspects.select(*by, "primaryid", normalize_term("drugname").alias("drugname"))
        .join(factors, [*by, "primaryid"])
        .groupBy(*by, "drugname")
        .agg(
            F.sum(F.col("r") * F.col("i") * F.col("o") * F.col("t")).alias("ADR_Count"),
            F.sum(F.col("r") * F.col("i") * F.col("d") * F.col("t")).alias("severe_rows"),
        )
    )
    total = counts.groupBy(*by).agg(F.sum("ADR_Count").alias("total"))
    shared = counts.join(total, list(by)) if by else counts.crossJoin(F.broadcast(total))  # one-row side
    summary = (
        shared
        .join(leading_indications(ex, by=by), [*by, "drugname"], "left")
        .select(
            *by,
            "drugname",
            F.col("ADR_Count").cast("bigint").alias("ADR_Count"),
            F.coalesce("indi_pt", F.lit("")).alias("indi_pt"),
            (F.col("severe_rows") / F.col("ADR_Count")).cast("double").alias("Severe_Outcome_Rate"),
            (F.col("ADR_Count") / F.col("total")).cast("double").alias("ADR_Rate"),
        )
    )
    return summary


def rank_drugs(summary: DataFrame, k: int | None = 10) -> DataFrame:
    """Drugs ranked by ADR_Count descending, ties by name; the top ``k``."""
    ordered = summary.orderBy(F.col("ADR_Count").desc(), F.col("drugname").asc())
    if k is not None:
        ordered = ordered.limit(k)
    w = Window.orderBy(F.col("ADR_Count").desc(), F.col("drugname").asc())
    # The ranked set is at most k rows here, so a global window is cheap.
    return ordered.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "drugname",
        "ADR_Count",
        "Severe_Outcome_Rate",
        "ADR_Rate",
    )


def drug_catalog(summary: DataFrame) -> DataFrame:
    """Distinct non-null drug names in code-point order with 1-based position."""
    from medsafe.operators.ranking import dense_position

    names = summary.where(F.col("drugname").isNotNull()).select("drugname").distinct()
    return dense_position(names, "drugname", "position").select("position", "drugname")


def drug_signal_lookup(summary: DataFrame) -> DataFrame:
    """One signal row per normalised name; the smallest ADR_Count wins, ties by larger name."""
    keyed = summary.select(
        normalize_key("drugname").alias("name_key"),
        "drugname",
        F.coalesce("ADR_Rate", F.lit(0.0)).alias("adr_rate"),
        F.coalesce("Severe_Outcome_Rate", F.lit(0.0)).alias("severe_rate"),
        F.coalesce("ADR_Count", F.lit(0)).cast("bigint").alias("adr_count"),
    )
    w = Window.partitionBy("name_key").orderBy(F.col("adr_count").asc(), F.col("drugname").desc())
    return (
        keyed.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .select("name_key", "adr_rate", "severe_rate", "adr_count")
    )


# ---------------------------------------------------------------- (spark, base) reports


def _extracts(spark: SparkSession, base: str) -> Extracts:
    return Extracts(load(spark, base, "ae_extract_lines"))


def extract_file_discovery(spark: SparkSession, base: str) -> DataFrame:
    return extracts.discover_extract_files(load(spark, base, "ae_extract_lines"))


def extract_ingest_audit(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Lines of each extract file by what happens to them; the skipped ones go to the table ``quarantine``."""
    skipped_extract_lines(spark, base, quarantine)
    return extracts.ingest_audit(load(spark, base, "ae_extract_lines"))


def skipped_extract_lines(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Store the lines that parsing skips, with file and line number, and return them."""
    path = quarantine or work_path(spark, "skipped_extract_lines")
    extracts.skipped_lines(load(spark, base, "ae_extract_lines")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def drug_extract_rows(spark: SparkSession, base: str) -> DataFrame:
    return _extracts(spark, base).drug()


def primary_suspect_drugs(spark: SparkSession, base: str) -> DataFrame:
    return primary_suspects(_extracts(spark, base).drug()).select(
        "file_name", "line_no", "primaryid", "drugname", "role_cod"
    )


def distinct_indication_pairs(spark: SparkSession, base: str) -> DataFrame:
    return distinct_indications(_extracts(spark, base).indi())


def first_demographics_per_report(spark: SparkSession, base: str) -> DataFrame:
    return first_demographics(_extracts(spark, base).demo())


def suspect_reaction_pairs(spark: SparkSession, base: str) -> DataFrame:
    ex = _extracts(spark, base)
    return drug_reaction_pairs(primary_suspects(ex.drug()), ex.reac())


def assembled_case_rows(spark: SparkSession, base: str) -> DataFrame:
    return assemble_cases(_extracts(spark, base))


def drug_leading_indications(spark: SparkSession, base: str) -> DataFrame:
    ex = _extracts(spark, base)
    drugs = (
        primary_suspects(ex.drug())
        .join(ex.reac().where(F.col("pt").isNotNull()).select("primaryid"), "primaryid", "left_semi")
        .select(normalize_term("drugname").alias("drugname"))
        .distinct()
    )
    return drugs.join(leading_indications(ex), "drugname", "left").select(
        "drugname", F.coalesce("indi_pt", F.lit("")).alias("indi_pt")
    )


def drug_safety(spark: SparkSession, base: str) -> DataFrame:
    """The drug safety summary of the extract lines stored under ``base``."""
    return drug_safety_summary(_extracts(spark, base))


def drug_safety_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Compute the drug summary, write it sorted by ADR_Count descending, and return it."""
    from medsafe.session import work_path

    out = out_dir or work_path(spark, "drug_summary")
    summary = drug_safety(spark, base).orderBy(F.col("ADR_Count").desc(), "drugname")
    summary.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def top_adverse_event_drugs(spark: SparkSession, base: str) -> DataFrame:
    return rank_drugs(drug_safety(spark, base), 10)


def drug_catalog_report(spark: SparkSession, base: str) -> DataFrame:
    return drug_catalog(drug_safety(spark, base))


def drug_signal_lookup_report(spark: SparkSession, base: str) -> DataFrame:
    return drug_signal_lookup(drug_safety(spark, base))
