"""Reference SQL (DuckDB dialect) for reports over several releases, over a view ``ae_release_lines``."""

from medsafe.plans.drug_safety_sql import _BASE, _kind

_FIELDS = ["primaryid", "caseid", "caseversion", "event_dt", "sex", "gndr_cod", "reporter_country"]
_DEMO = _kind("demo", "demo", _FIELDS).replace("ae_extract_lines", "ae_release_lines")

CURRENT_REPORTS_SQL = f"""
WITH {_DEMO},
ranked AS (
  SELECT demo.*, nullif(upper(regexp_extract({_BASE}, '[0-9][0-9][Qq][1-4]')), '') AS quarter, list_contains(names, 'sex') AS has_sex,
    CASE WHEN regexp_full_match(caseversion, '[0-9]+') THEN caseversion::HUGEINT ELSE -1 END AS version
  FROM demo JOIN demo_hdr USING (file_name) WHERE caseid IS NOT NULL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY caseid ORDER BY version DESC, coalesce(quarter, '') DESC, file_name DESC, line_no DESC) AS place,
    count(*) OVER (PARTITION BY caseid) AS deliveries FROM ranked
)
SELECT caseid, primaryid, caseversion, quarter, event_dt, CASE WHEN has_sex THEN sex ELSE gndr_cod END AS sex, reporter_country,
  (SELECT count(DISTINCT r.primaryid) FROM ranked r WHERE r.caseid = p.caseid) AS versions, deliveries
FROM placed p WHERE place = 1
"""
