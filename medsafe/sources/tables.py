"""Declared schemas of the hospital, adverse-event and case tables, and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

L, I, S, D, TS, DT = (
    T.LongType(),
    T.IntegerType(),
    T.StringType(),
    T.DoubleType(),
    T.TimestampNTZType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("subject_id", L), ("gender", S), ("anchor_age", I), ("anchor_year", I),
        ("anchor_year_group", S), ("dod", DT),
    ),
    "admissions": _schema(
        ("subject_id", L), ("hadm_id", L), ("admittime", TS), ("dischtime", TS),
        ("deathtime", TS), ("admission_type", S), ("edregtime", TS), ("edouttime", TS),
        ("hospital_expire_flag", I),
    ),
    "icustays": _schema(
        ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("first_careunit", S),
        ("last_careunit", S), ("intime", TS), ("outtime", TS), ("los", D),
    ),
    "diagnoses_icd": _schema(
        ("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd_code", S), ("icd_version", I),
    ),
    "d_icd_diagnoses": _schema(("icd_code", S), ("icd_version", I), ("long_title", S)),
    "procedures_icd": _schema(
        ("subject_id", L), ("hadm_id", L), ("seq_num", I), ("chartdate", DT), ("icd_code", S), ("icd_version", I),
    ),
    "d_icd_procedures": _schema(("icd_code", S), ("icd_version", I), ("long_title", S)),
    "chartevents": _schema(("stay_id", L), ("itemid", L), ("charttime", TS), ("valuenum", D)),
    "prescriptions": _schema(
        ("subject_id", L), ("hadm_id", L), ("pharmacy_id", L), ("drug_type", S), ("drug", S),
        ("starttime", TS), ("stoptime", TS), ("route", S),
    ),
    "labevents": _schema(
        ("labevent_id", L), ("subject_id", L), ("hadm_id", L), ("itemid", L),
        ("charttime", TS), ("storetime", TS), ("value", S), ("valuenum", D),
        ("valueuom", S), ("flag", S),
    ),
    "d_labitems": _schema(("itemid", L), ("label", S), ("fluid", S), ("category", S)),
    "ae_extract_lines": _schema(("file_name", S), ("line_no", L), ("line", S)),
    "ae_release_lines": _schema(("file_name", S), ("line_no", L), ("line", S)),
    "case_reports": _schema(
        ("safety_report_id", S), ("report_type", S), ("serious", S), ("age_at_onset", S),
        ("age_group", S), ("sex", S), ("pregnant", S), ("lactating", S),
        ("body_weight_kg", D), ("drug_role", S), ("drug_name", S), ("reaction_event", S),
        ("outcome", S), ("reporter_country", S), ("date_received", DT),
    ),
    "case_drugs": _schema(
        ("safety_report_id", S), ("drug_name", S), ("drug_role", S), ("route", S), ("dose", S),
    ),
    "case_reactions": _schema(
        ("safety_report_id", S), ("pt", S), ("serious", S), ("outcome", S),
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    Known tables are read with their declared schema, so a column that drifted
    in type fails at the scan instead of deep inside a job.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def check_inputs(spark: SparkSession, base: str, names: list[str]) -> DataFrame:
    """(name, found) for each required table; an empty table counts as found."""
    def found(name: str) -> bool:
        try:
            spark.read.parquet(table_path(base, name))
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return False
        return True

    return spark.createDataFrame([(n, found(n)) for n in names], "name string, found boolean")


def require_inputs(spark: SparkSession, base: str, names: list[str]) -> None:
    """Raise one error that names every missing table."""
    missing = [r["name"] for r in check_inputs(spark, base, names).where("not found").collect()]
    if missing:
        raise FileNotFoundError(f"missing inputs below {base}: {', '.join(missing)}")
