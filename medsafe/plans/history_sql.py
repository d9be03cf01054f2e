"""Reference SQL (DuckDB dialect) for what was known at a moment: every admission and drug start looks at all rows before it."""

from medsafe.functions.text import STRIP_PATTERN
from medsafe.plans.history import LAST_LABS
from medsafe.plans.hospital_sql import KEY_LAB_EVENTS_CTE

_EARLIER = """(SELECT e.hadm_id FROM admissions e
  WHERE e.subject_id = a.subject_id AND e.admittime < a.admittime AND e.dischtime < a.admittime)"""


def _last_lab(item: int, name: str) -> str:
    return f"""(SELECT arg_max(l.valuenum, (l.charttime, l.labevent_id)) FROM labevents l WHERE l.subject_id = a.subject_id
    AND l.itemid = {item} AND l.valuenum IS NOT NULL AND l.charttime < a.admittime) AS {name}"""


ADMISSION_HISTORY_SQL = f"""
SELECT subject_id, hadm_id, admittime,
  (SELECT count(*) FROM {_EARLIER}) AS prior_admissions,
  (SELECT (epoch_us(a.admittime) - epoch_us(max(e.dischtime))) / 86400000000.0 FROM admissions e
    WHERE e.subject_id = a.subject_id AND e.admittime < a.admittime AND e.dischtime < a.admittime) AS days_since_discharge,
  (SELECT count(*) FROM diagnoses_icd x WHERE x.hadm_id IN {_EARLIER}) AS prior_diagnoses,
  (SELECT count(*) FROM prescriptions x WHERE x.hadm_id IN {_EARLIER}) AS prior_prescriptions,
  (SELECT count(*) FROM icustays x WHERE x.hadm_id IN {_EARLIER}) AS prior_icu_stays,
  {", ".join(_last_lab(item, name) for item, name in LAST_LABS.items())}
FROM admissions a
"""

LAB_CHANGE_AFTER_DRUG_SQL = KEY_LAB_EVENTS_CTE + f""",
results AS (SELECT * FROM key_labs WHERE hadm_id IS NOT NULL AND charttime IS NOT NULL AND valuenum IS NOT NULL),
starts AS (
  SELECT hadm_id, upper(regexp_replace(drug, '{STRIP_PATTERN}', '', 'g')) AS drugname, min(starttime) AS begun
  FROM prescriptions WHERE hadm_id IS NOT NULL AND drug IS NOT NULL GROUP BY 1, 2
),
compared AS (
  SELECT s.hadm_id, drugname, lab_name,
    arg_max(valuenum, (charttime, labevent_id)) FILTER (WHERE charttime <= begun) AS before,
    arg_max(valuenum, (charttime, labevent_id)) FILTER (WHERE charttime > begun) AS after
  FROM starts s JOIN results r ON s.hadm_id = r.hadm_id GROUP BY 1, 2, 3
)
SELECT drugname, lab_name, count(*) AS admissions, avg(before) AS mean_before, avg(after) AS mean_after,
  count(*) FILTER (WHERE after > before) AS rises
FROM compared WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY 1, 2
"""
