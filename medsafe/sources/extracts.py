"""Adverse-event extract files: discovery, header-driven parsing and ingest audit.

The input is the raw text of the quarterly extract files as a line table
``(file_name, line_no, line)``; line 1 of each file is its ``$``-separated
header. Parsing stays a column expression (``split`` + ``get``), so it runs
inside whole-stage codegen; only the distinct headers (one per file) reach the
driver, to fix the output schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medsafe.sources.tables import SCHEMAS

# Extract kinds, in the order a file name is tested against them.
KINDS = ["demo", "drug", "reac", "indi", "outc", "ther", "rpsr"]

# Field values read as missing: the empty field and the usual NA spellings.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "NaN",
    "-NaN", "nan", "-nan", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

SEPARATOR = r"\$"
BOM = "﻿"


def base_name(file_name: Column | str = "file_name") -> Column:
    """The part of a path after the last ``/``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"([^/]*)$", 1)


def is_text_file(file_name: Column | str = "file_name") -> Column:
    return F.lower(base_name(file_name)).endswith(".txt")


def matches_keyword(keyword: str, file_name: Column | str = "file_name") -> Column:
    """File name (after the last ``/``) contains ``keyword`` ignoring case and ends in .txt."""
    return F.lower(base_name(file_name)).contains(keyword.lower()) & is_text_file(file_name)


def file_kind(file_name: Column | str = "file_name") -> Column:
    """The first kind contained in the upper-cased base name; null if none or not .txt."""
    upper = F.upper(base_name(file_name))
    e = F.lit(None).cast("string")
    for k in reversed(KINDS):
        e = F.when(upper.contains(k.upper()), F.lit(k.upper())).otherwise(e)
    return F.when(is_text_file(file_name), e)


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line table of stored extract lines (Parquet with file_name, line_no, line)."""
    return spark.read.schema(SCHEMAS["ae_extract_lines"]).parquet(path)


def release_quarter(file_name: Column | str = "file_name") -> Column:
    """The quarter in a file's name, such as ``23Q4`` (the first one after the last ``/``); null if there is none."""
    found = F.upper(F.regexp_extract(base_name(file_name), "([0-9]{2}[Qq][1-4])", 1))
    return F.when(found != "", found)


def discover_extract_files(lines: DataFrame, keywords: list[str] = KINDS) -> DataFrame:
    """One row per (keyword, file_name) whose name matches; ``lines`` = its line count.

    Every matching file is returned, not only the first; a keyword with no match
    gives no row.
    """
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    kw = F.explode(F.array(*[F.lit(k) for k in keywords])).alias("keyword")
    return (
        per_file.select(kw, "file_name", "lines")
        .where(F.lower(base_name("file_name")).contains(F.col("keyword")) & is_text_file())
        .select("keyword", "file_name", "lines")
    )


def header_names(line: Column | str = "line") -> Column:
    """Header fields split on ``$``, trimmed, with a leading byte-order mark removed."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.split(F.regexp_replace(c, f"^{BOM}", ""), SEPARATOR, -1)
    return F.transform(raw, lambda x: F.regexp_replace(x, r"(?U)^[\s\x{feff}]+|\s+$", ""))


def _headers(lines: DataFrame, keyword: str | None) -> DataFrame:
    rows = lines.where(F.col("line_no") == 1)
    if keyword is not None:
        rows = rows.where(matches_keyword(keyword))
    return rows.select("file_name", header_names().alias("names"))


def field_value(fields: Column, index0: Column) -> Column:
    """The field at a 0-based index, null past the end or when it is a missing token."""
    v = F.get(fields, index0)
    return F.when(~v.isin(NULL_TOKENS), v)


def collect_headers(lines: DataFrame) -> list[tuple[str, list[str]]]:
    """(file_name, header names) of every file: one small row per file, read once."""
    rows = _headers(lines, None).collect()
    return [(r["file_name"], list(r["names"])) for r in rows]


def has_keyword(keyword: str, file_name: str) -> bool:
    """As ``matches_keyword``, for one name."""
    name = file_name.rsplit("/", 1)[-1].lower()
    return keyword.lower() in name and name.endswith(".txt")


def parse_extract(lines: DataFrame, keyword: str, columns: list[str] | None = None,
                  headers: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Parse the data lines of every file matching ``keyword`` into named string fields.

    Fields are named by each file's own header, so files whose columns come in a
    different order parse alike. A line with more fields than its header is
    skipped; a shorter one gets nulls for the missing trailing fields. Empty
    lines are ignored. Returns ``file_name, line_no`` and the fields.
    ``headers`` (from ``collect_headers``) avoids reading the headers again.
    """
    if headers is None:
        headers = collect_headers(lines)
    matched = sorted((f, n) for f, n in headers if has_keyword(keyword, f))
    if columns is None:
        columns = []
        for _, names in matched:
            for n in names:
                if n not in columns:
                    columns.append(n)
    spark = lines.sparkSession
    schema = T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("names", T.ArrayType(T.StringType()))]
    )
    # One row per matching file, already held by the driver: a proven-small broadcast.
    header_table = F.broadcast(spark.createDataFrame(matched, schema))
    data = (
        lines.where((F.col("line_no") > 1) & (F.col("line") != "") & F.col("file_name").isin([f for f, _ in matched]))  # pushed to the scan
        .join(header_table, "file_name")
        .withColumn("fields", F.split("line", SEPARATOR, -1))
        .where(F.size("fields") <= F.size("names"))
    )
    return data.select(
        "file_name",
        "line_no",
        *[
            field_value(F.col("fields"), F.array_position("names", F.lit(c)).cast("int") - 1)
            .alias(c)
            for c in columns
        ],
    )


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Per file: kind, header width and names, and kept, padded and skipped line counts."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.size(header_names()).cast("int").alias("header_fields"),
        F.array_join(header_names(), ",").alias("header_names"),
    )
    # Collapse to (file, field count) before joining: one row per width per file.
    widths = (
        lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
        .groupBy("file_name", F.size(F.split("line", SEPARATOR, -1)).alias("n"))
        .agg(F.count(F.lit(1)).alias("k"))
    )
    hf = F.col("header_fields")
    data = (
        widths.join(headers.select("file_name", "header_fields"), "file_name")
        .groupBy("file_name")
        .agg(
            F.sum("k").alias("data_lines"),
            F.sum(F.when(F.col("n") == hf, F.col("k")).otherwise(0)).alias("kept_lines"),
            F.sum(F.when(F.col("n") < hf, F.col("k")).otherwise(0)).alias("padded_lines"),
            F.sum(F.when(F.col("n") > hf, F.col("k")).otherwise(0)).alias("skipped_lines"),
        )
    )
    return headers.join(data, "file_name", "left").select(
        "file_name",
        file_kind().alias("kind"),
        "header_fields",
        "header_names",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("kept_lines", F.lit(0)).cast("bigint").alias("kept_lines"),
        F.coalesce("padded_lines", F.lit(0)).cast("bigint").alias("padded_lines"),
        F.coalesce("skipped_lines", F.lit(0)).cast("bigint").alias("skipped_lines"),
    )


def skipped_lines(lines: DataFrame) -> DataFrame:
    """The over-long lines that parsing skips, with file name and line number (quarantine)."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.size(header_names()).alias("header_fields")
    )
    return (
        lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
        .join(headers, "file_name")
        .withColumn("line_fields", F.size(F.split("line", SEPARATOR, -1)))
        .where(F.col("line_fields") > F.col("header_fields"))
        .select("file_name", "line_no", "header_fields", "line_fields", "line")
    )
