"""Reference SQL (DuckDB dialect) for the drug safety steps, over a view ``ae_extract_lines``.

These state the results literally — every extract parsed by its header, the
full fan-out of case rows materialised — and serve as test oracles for the
Spark plans in ``drug_safety``, which compute the same numbers without the
fan-out.
"""

from medsafe.functions.text import STRIP_PATTERN
from medsafe.sources.extracts import NULL_TOKENS

_NULLS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_BASE = r"regexp_extract(file_name, '([^/]*)$', 1)"


def _norm(x: str) -> str:
    return f"upper(regexp_replace({x}, '{STRIP_PATTERN}', '', 'g'))"


def _kind(name: str, keyword: str, cols: list[str]) -> str:
    fields = ",\n    ".join(
        f"CASE WHEN f[list_position(names, '{c}')] IN ({_NULLS}) THEN NULL "
        f"ELSE f[list_position(names, '{c}')] END AS {c}"
        for c in cols
    )
    match = f"lower({_BASE}) LIKE '%{keyword}%' AND lower({_BASE}) LIKE '%.txt'"
    return f"""{name}_hdr AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(line, '^\\x{{feff}}', ''), '$'),
                        lambda x: regexp_replace(x, '^[\\s\\x{{feff}}]+|\\s+$', '', 'g')) AS names
  FROM ae_extract_lines WHERE line_no = 1 AND {match}
),
{name} AS (
  SELECT l.file_name, l.line_no,
    {fields}
  FROM (SELECT file_name, line_no, string_split(line, '$') AS f FROM ae_extract_lines
        WHERE line_no > 1 AND line <> '' AND {match}) l
  JOIN {name}_hdr h USING (file_name)
  WHERE len(l.f) <= len(h.names)
)"""


DRUG_COLUMNS = ["primaryid", "caseid", "drug_seq", "role_cod", "drugname", "prod_ai", "route", "dose_vbm"]

PARSED = "WITH " + ",\n".join([
    _kind("drug", "drug", DRUG_COLUMNS),
    _kind("reac", "reac", ["primaryid", "pt"]),
    _kind("indi", "indi", ["primaryid", "indi_pt"]),
    _kind("outc", "outc", ["primaryid", "outc_code"]),
    _kind("ther", "ther", ["primaryid", "start_dt", "end_dt"]),
    _kind("demo", "demo", ["primaryid", "age", "age_cod", "gndr_cod", "reporter_country"]),
])

CASE_ROWS_CTE = PARSED + f""",
suspects AS (SELECT * FROM drug WHERE drugname IS NOT NULL AND upper(role_cod) = 'PS'),
pairs AS (
  SELECT s.primaryid, s.drugname, s.role_cod, r.pt, s.file_name AS dfile, s.line_no AS dline,
         r.file_name AS rfile, r.line_no AS rline
  FROM suspects s JOIN reac r ON s.primaryid = r.primaryid WHERE r.pt IS NOT NULL
),
indi_first AS (
  SELECT primaryid, indi_pt, file_name AS ifile, line_no AS iline FROM (
    SELECT *, row_number() OVER (PARTITION BY primaryid, indi_pt ORDER BY file_name, line_no) AS k FROM indi
  ) WHERE k = 1
),
outc_d AS (SELECT DISTINCT primaryid, outc_code FROM outc),
ther_d AS (SELECT DISTINCT primaryid, start_dt, end_dt FROM ther),
demo_first AS (
  SELECT primaryid, age, age_cod, gndr_cod, reporter_country FROM (
    SELECT *, row_number() OVER (PARTITION BY primaryid ORDER BY file_name, line_no) AS k
    FROM demo WHERE primaryid IS NOT NULL
  ) WHERE k = 1
),
cases AS (
  SELECT p.*, i.indi_pt, i.ifile, i.iline, o.outc_code, t.start_dt, t.end_dt,
         d.age, d.age_cod, d.gndr_cod, d.reporter_country
  FROM pairs p
  LEFT JOIN indi_first i ON p.primaryid = i.primaryid
  LEFT JOIN outc_d o ON p.primaryid = o.primaryid
  LEFT JOIN demo_first d ON p.primaryid = d.primaryid
  LEFT JOIN ther_d t ON p.primaryid = t.primaryid
),
lead_ind AS (
  SELECT drugname, string_agg(ind, ', ' ORDER BY dfile, dline, rfile, rline, ifile, iline) AS indi_pt FROM (
    SELECT *, row_number() OVER (PARTITION BY drugname ORDER BY dfile, dline, rfile, rline, ifile, iline) AS pos FROM (
      SELECT *, row_number() OVER (PARTITION BY drugname, ind ORDER BY dfile, dline, rfile, rline, ifile, iline) AS k
      FROM (SELECT {_norm('drugname')} AS drugname, {_norm('indi_pt')} AS ind, dfile, dline, rfile, rline, ifile, iline
            FROM cases) WHERE ind IS NOT NULL
    ) WHERE k = 1
  ) WHERE pos <= 3 GROUP BY drugname
),
summary AS (
  SELECT c.drugname, count(*) AS ADR_Count, coalesce(any_value(l.indi_pt), '') AS indi_pt,
         avg(CASE WHEN outc_code = 'DE' THEN 1.0 ELSE 0.0 END) AS Severe_Outcome_Rate,
         count(*) / sum(count(*)) OVER () AS ADR_Rate
  FROM (SELECT {_norm('drugname')} AS drugname, outc_code FROM cases) c
  LEFT JOIN lead_ind l ON c.drugname = l.drugname
  GROUP BY c.drugname
)"""

EXTRACT_FILE_DISCOVERY_SQL = f"""
SELECT k.keyword, f.file_name, f.lines
FROM (SELECT file_name, count(*) AS lines FROM ae_extract_lines GROUP BY file_name) f,
     (SELECT unnest(['demo', 'drug', 'reac', 'indi', 'outc', 'ther', 'rpsr']) AS keyword) k
WHERE lower({_BASE}) LIKE '%' || k.keyword || '%' AND lower({_BASE}) LIKE '%.txt'
"""

EXTRACT_INGEST_AUDIT_SQL = f"""
WITH hdr AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(line, '^\\x{{feff}}', ''), '$'),
                        lambda x: regexp_replace(x, '^[\\s\\x{{feff}}]+|\\s+$', '', 'g')) AS names
  FROM ae_extract_lines WHERE line_no = 1
),
d AS (
  SELECT file_name, len(string_split(line, '$')) AS n FROM ae_extract_lines WHERE line_no > 1 AND line <> ''
)
SELECT h.file_name,
  CASE WHEN lower({_BASE.replace('file_name', 'h.file_name')}) NOT LIKE '%.txt' THEN NULL
       WHEN upper({_BASE.replace('file_name', 'h.file_name')}) LIKE '%DEMO%' THEN 'DEMO'
       WHEN upper({_BASE.replace('file_name', 'h.file_name')}) LIKE '%DRUG%' THEN 'DRUG'
       WHEN upper({_BASE.replace('file_name', 'h.file_name')}) LIKE '%REAC%' THEN 'REAC'
       WHEN upper({_BASE.replace('file_name', 'h.file_name')}) LIKE '%INDI%' THEN 'INDI'
       WHEN upper({_BASE.replace('file_name', 'h.file_name')}) LIKE '%OUTC%' THEN 'OUTC'
       WHEN upper({_BASE.replace('file_name', 'h.file_name')}) LIKE '%THER%' THEN 'THER'
       WHEN upper({_BASE.replace('file_name', 'h.file_name')}) LIKE '%RPSR%' THEN 'RPSR' END AS kind,
  len(h.names)::INTEGER AS header_fields,
  array_to_string(h.names, ',') AS header_names,
  count(d.n) AS data_lines,
  count(*) FILTER (WHERE d.n = len(h.names)) AS kept_lines,
  count(*) FILTER (WHERE d.n < len(h.names)) AS padded_lines,
  count(*) FILTER (WHERE d.n > len(h.names)) AS skipped_lines
FROM hdr h LEFT JOIN d USING (file_name)
GROUP BY h.file_name, h.names
"""

DRUG_EXTRACT_ROWS_SQL = PARSED + "\nSELECT * FROM drug"

PRIMARY_SUSPECT_DRUGS_SQL = PARSED + """
SELECT file_name, line_no, primaryid, drugname, role_cod FROM drug
WHERE drugname IS NOT NULL AND upper(role_cod) = 'PS'"""

DISTINCT_INDICATIONS_SQL = PARSED + """
SELECT primaryid, indi_pt, file_name AS first_file_name, line_no AS first_line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY primaryid, indi_pt ORDER BY file_name, line_no) AS k FROM indi
) WHERE k = 1"""

FIRST_DEMOGRAPHICS_SQL = PARSED + """
SELECT primaryid, age, age_cod, gndr_cod, reporter_country FROM (
  SELECT *, row_number() OVER (PARTITION BY primaryid ORDER BY file_name, line_no) AS k
  FROM demo WHERE primaryid IS NOT NULL
) WHERE k = 1"""

DRUG_REACTION_PAIRS_SQL = CASE_ROWS_CTE + "\nSELECT primaryid, drugname, role_cod, pt FROM pairs"

ASSEMBLED_CASE_ROWS_SQL = CASE_ROWS_CTE + f"""
SELECT primaryid, {_norm('drugname')} AS drugname, {_norm('pt')} AS pt, {_norm('indi_pt')} AS indi_pt,
       outc_code, age, age_cod, gndr_cod, {_norm('reporter_country')} AS reporter_country, start_dt, end_dt
FROM cases"""

LEADING_INDICATIONS_SQL = CASE_ROWS_CTE + "\nSELECT drugname, indi_pt FROM summary"

DRUG_SAFETY_SUMMARY_SQL = CASE_ROWS_CTE + """
SELECT drugname, ADR_Count, indi_pt, Severe_Outcome_Rate, ADR_Rate FROM summary"""

TOP_ADVERSE_EVENT_DRUGS_SQL = CASE_ROWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ADR_Count DESC, drugname) AS INTEGER) AS rank,
       drugname, ADR_Count, Severe_Outcome_Rate, ADR_Rate
FROM summary ORDER BY ADR_Count DESC, drugname LIMIT 10"""

DRUG_CATALOG_SQL = CASE_ROWS_CTE + """
SELECT row_number() OVER (ORDER BY drugname) AS position, drugname
FROM (SELECT DISTINCT drugname FROM summary WHERE drugname IS NOT NULL)"""

LOOKUP_CTE = CASE_ROWS_CTE + f""",
keyed AS (
  SELECT coalesce({_norm('drugname')}, '') AS name_key, drugname,
         coalesce(ADR_Rate, 0.0) AS adr_rate, coalesce(Severe_Outcome_Rate, 0.0) AS severe_rate,
         coalesce(ADR_Count, 0) AS adr_count
  FROM summary
),
lookup AS (
  SELECT name_key, adr_rate, severe_rate, adr_count FROM (
    SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY adr_count, drugname DESC) AS k FROM keyed
  ) WHERE k = 1
)"""

DRUG_SIGNAL_LOOKUP_SQL = LOOKUP_CTE + "\nSELECT * FROM lookup"

ADVERSE_EVENT_SIGNAL_SQL = PARSED + f""",
d AS (SELECT DISTINCT primaryid, {_norm('drugname')} AS drugname FROM drug
      WHERE primaryid IS NOT NULL AND drugname IS NOT NULL AND upper(role_cod) = 'PS'),
r AS (SELECT DISTINCT primaryid, {_norm('pt')} AS pt FROM reac WHERE primaryid IS NOT NULL AND pt IS NOT NULL),
both_d AS (SELECT * FROM d WHERE primaryid IN (SELECT primaryid FROM r)),
both_r AS (SELECT * FROM r WHERE primaryid IN (SELECT primaryid FROM d)),
n AS (
  SELECT drugname, pt, count(*)::DOUBLE AS n_pair,
    (SELECT count(*) FROM both_d x WHERE x.drugname = p.drugname)::DOUBLE AS n_drug,
    (SELECT count(*) FROM both_r x WHERE x.pt = p.pt)::DOUBLE AS n_reaction,
    (SELECT count(DISTINCT primaryid) FROM both_d)::DOUBLE AS n_reports
  FROM (SELECT * FROM d JOIN r USING (primaryid)) p GROUP BY drugname, pt
)
SELECT *,
  CASE WHEN n_reports = n_drug OR n_reaction = n_pair THEN NULL
       ELSE (n_pair / n_drug) / ((n_reaction - n_pair) / (n_reports - n_drug)) END AS prr,
  CASE WHEN n_drug = n_pair OR n_reaction = n_pair THEN NULL
       ELSE n_pair * (n_reports - n_drug - n_reaction + n_pair) / ((n_drug - n_pair) * (n_reaction - n_pair)) END AS ror
FROM n"""
