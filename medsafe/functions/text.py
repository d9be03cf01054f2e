"""Text cleaning expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space, the characters Python's str.isspace accepts: tab, line
# feed, vertical tab, form feed, carriage return, the C0 separators 1C-1F,
# space, next line, no-break space, ogham space, the spaces 2000-200A, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# space. Written as a character class that Java and RE2 regexes both accept.
WHITESPACE_CLASS = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_unicode(c: Column | str) -> Column:
    """Trim Unicode white space (tabs, no-break spaces, ...) at both ends; null stays null."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, STRIP_PATTERN, "")


def normalize_term(c: Column | str) -> Column:
    """Trim Unicode white space at both ends and upper-case; null stays null."""
    return F.upper(strip_unicode(c))


def normalize_key(c: Column | str) -> Column:
    """As ``normalize_term`` but null becomes the empty string (a lookup key)."""
    return F.coalesce(normalize_term(c), F.lit(""))


def normalize_terms(df: DataFrame, cols: list[str], null_as: str | None = None) -> DataFrame:
    """Upper-case and strip each named column in place."""
    out = df
    for c in cols:
        e = normalize_term(c)
        if null_as is not None:
            e = F.coalesce(e, F.lit(null_as))
        out = out.withColumn(c, e)
    return out


def clean_name(name: str) -> str:
    """Strip, lower-case, space to underscore, drop anything outside [a-z0-9_]."""
    s = name.strip().lower().replace(" ", "_")
    return re.sub(r"[^a-z0-9_]", "", s)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column by ``clean_name``; two names cleaning alike is an error."""
    new = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both clean to {n!r}")
        seen[n] = old
    return df.toDF(*new)


def conform_columns(df: DataFrame, schema: list[tuple[str, str]], aliases: dict[str, str] | None = None) -> DataFrame:
    """Select ``schema``'s columns in order: aliased names are renamed, absent ones added as typed nulls."""
    aliases = aliases or {}
    present = set(df.columns)
    out = []
    for name, dtype in schema:
        src = next((a for a, n in aliases.items() if n == name and a in present), name if name in present else None)
        out.append((F.col(src) if src is not None else F.lit(None)).cast(dtype).alias(name))
    return df.select(*out)


def fill_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Null becomes 0 in the named columns only (counts after a left join)."""
    return df.fillna(0, subset=[c for c in cols if c in df.columns])
