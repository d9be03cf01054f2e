"""Reference SQL (DuckDB dialect) for the hospital summaries, over views named after the tables."""

from medsafe.plans.hospital import KEY_LABS, VITAL_SIGNS

_KEY_MAP = "MAP {" + ", ".join(f"{k}: '{v}'" for k, v in KEY_LABS.items()) + "}"
_DAYS = "((epoch_us(dischtime) - epoch_us(admittime)) / 86400000000.0)"

ADMISSION_SUMMARY_SQL = f"""
SELECT a.*, {_DAYS} AS los_days, p.gender, p.anchor_age,
  coalesce(d.n, 0) AS num_diagnoses, coalesce(r.n, 0) AS num_prescriptions,
  coalesce(l.n, 0) AS num_lab_tests, coalesce(i.n, 0) AS num_icu_stays, coalesce(i.los, 0.0) AS total_icu_los
FROM admissions a
LEFT JOIN patients p ON a.subject_id = p.subject_id
LEFT JOIN (SELECT hadm_id, count(*) n FROM diagnoses_icd GROUP BY 1) d ON a.hadm_id = d.hadm_id
LEFT JOIN (SELECT hadm_id, count(*) n FROM prescriptions GROUP BY 1) r ON a.hadm_id = r.hadm_id
LEFT JOIN (SELECT hadm_id, count(*) n FROM labevents GROUP BY 1) l ON a.hadm_id = l.hadm_id
LEFT JOIN (SELECT hadm_id, count(*) n, sum(los) los FROM icustays GROUP BY 1) i ON a.hadm_id = i.hadm_id
"""

PATIENT_SUMMARY_SQL = f"""
SELECT p.*, coalesce(a.n, 0) AS num_admissions, a.avg_los AS avg_los_days,
  coalesce(a.died, 0) AS ever_died_in_hospital,
  coalesce(d.n, 0) AS total_diagnoses, coalesce(o.n, 0) AS total_procedures, coalesce(r.n, 0) AS total_prescriptions,
  coalesce(l.n, 0) AS total_lab_tests, coalesce(i.n, 0) AS num_icu_stays, coalesce(i.los, 0.0) AS total_icu_los_days
FROM patients p
LEFT JOIN (SELECT subject_id, count(*) n, avg({_DAYS}) avg_los, max(hospital_expire_flag) died FROM admissions GROUP BY 1) a
  ON p.subject_id = a.subject_id
LEFT JOIN (SELECT subject_id, count(*) n FROM diagnoses_icd GROUP BY 1) d ON p.subject_id = d.subject_id
LEFT JOIN (SELECT subject_id, count(*) n FROM procedures_icd GROUP BY 1) o ON p.subject_id = o.subject_id
LEFT JOIN (SELECT subject_id, count(*) n FROM prescriptions GROUP BY 1) r ON p.subject_id = r.subject_id
LEFT JOIN (SELECT subject_id, count(*) n FROM labevents GROUP BY 1) l ON p.subject_id = l.subject_id
LEFT JOIN (SELECT subject_id, count(*) n, sum(los) los FROM icustays GROUP BY 1) i ON p.subject_id = i.subject_id
"""

DIAGNOSES_WITH_TITLES_SQL = """
SELECT d.*, t.long_title FROM diagnoses_icd d
LEFT JOIN (SELECT DISTINCT icd_code, icd_version, long_title FROM d_icd_diagnoses) t
  ON d.icd_code = t.icd_code AND d.icd_version = t.icd_version
"""

LABS_WITH_LABELS_SQL = """
SELECT l.*, d.label, d.fluid, d.category FROM labevents l LEFT JOIN d_labitems d ON l.itemid = d.itemid
"""

KEY_LAB_EVENTS_CTE = f"""
WITH key_labs AS (
  SELECT l.labevent_id, l.subject_id, l.hadm_id, l.itemid, l.charttime, l.valuenum, d.label,
         {_KEY_MAP}[l.itemid] AS lab_name
  FROM labevents l LEFT JOIN d_labitems d ON l.itemid = d.itemid
  WHERE l.itemid IN ({", ".join(str(k) for k in KEY_LABS)})
)"""

KEY_LAB_EVENTS_SQL = KEY_LAB_EVENTS_CTE + "\nSELECT * FROM key_labs"

LAB_FIRST_LAST_SQL = KEY_LAB_EVENTS_CTE + """
SELECT g.hadm_id, g.lab_name, f.first_value, f.last_value FROM
  (SELECT DISTINCT hadm_id, lab_name FROM key_labs WHERE hadm_id IS NOT NULL) g
LEFT JOIN (
  SELECT hadm_id, lab_name,
    max(CASE WHEN a = 1 THEN valuenum END) AS first_value,
    max(CASE WHEN b = 1 THEN valuenum END) AS last_value
  FROM (
    SELECT *, row_number() OVER (PARTITION BY hadm_id, lab_name ORDER BY charttime ASC NULLS LAST, labevent_id, valuenum) a,
              row_number() OVER (PARTITION BY hadm_id, lab_name ORDER BY charttime DESC NULLS FIRST, labevent_id DESC, valuenum DESC) b
    FROM key_labs WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL
  ) GROUP BY 1, 2
) f USING (hadm_id, lab_name)
"""

LAB_MEASUREMENT_STATS_SQL = KEY_LAB_EVENTS_CTE + """
SELECT lab_name, count(valuenum) AS n,
  round_even(avg(valuenum), 2) AS mean, round_even(stddev_samp(valuenum), 2) AS std,
  round_even(min(valuenum), 2) AS min, round_even(max(valuenum), 2) AS max
FROM key_labs GROUP BY lab_name
"""

FACT_TABLE_PROFILE_SQL = """
SELECT 'admissions' AS table_name, count(*) AS row_count, count(DISTINCT subject_id) AS subjects,
  count(DISTINCT hadm_id) AS admissions, NULL::BIGINT AS stays, NULL::BIGINT AS icd9_rows, NULL::BIGINT AS icd10_rows FROM admissions
UNION ALL SELECT 'icustays', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id), count(DISTINCT stay_id), NULL, NULL FROM icustays
UNION ALL SELECT 'diagnoses_icd', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id), NULL,
  count(*) FILTER (WHERE icd_version = 9), count(*) FILTER (WHERE icd_version = 10) FROM diagnoses_icd
UNION ALL SELECT 'prescriptions', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id), NULL, NULL, NULL FROM prescriptions
UNION ALL SELECT 'labevents', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id), NULL, NULL, NULL FROM labevents
"""

MEAN_EVENTS_PER_ADMISSION_SQL = """
SELECT 'diagnoses_icd' AS table_name, count(DISTINCT hadm_id) AS admissions, count(*) AS events,
  count(*) / count(DISTINCT hadm_id) AS mean_per_admission FROM diagnoses_icd WHERE hadm_id IS NOT NULL
UNION ALL SELECT 'prescriptions', count(DISTINCT hadm_id), count(*), count(*) / count(DISTINCT hadm_id) FROM prescriptions WHERE hadm_id IS NOT NULL
UNION ALL SELECT 'labevents', count(DISTINCT hadm_id), count(*), count(*) / count(DISTINCT hadm_id) FROM labevents WHERE hadm_id IS NOT NULL
"""

HOSPITAL_STAY_STATISTICS_SQL = f"""
SELECT count(*) AS admissions, avg({_DAYS}) AS mean_los_days, quantile_cont({_DAYS}, 0.5) AS median_los_days,
  100.0 * avg(hospital_expire_flag) AS mortality_pct FROM admissions
"""

ICU_STAY_STATISTICS_SQL = """
SELECT count(DISTINCT stay_id) AS stays, count(DISTINCT subject_id) AS patients, avg(los) AS mean_los,
  quantile_cont(los, 0.5) AS median_los FROM icustays
"""

CARE_UNIT_DISTRIBUTION_SQL = """
SELECT first_careunit AS care_unit, count(*) AS count FROM icustays WHERE first_careunit IS NOT NULL GROUP BY 1
"""

ADMISSION_SUMMARY_DESCRIBE_SQL = "WITH s AS (" + ADMISSION_SUMMARY_SQL + """),
long AS (
  SELECT 'los_days' AS column_name, los_days::DOUBLE AS v FROM s
  UNION ALL SELECT 'num_diagnoses', num_diagnoses::DOUBLE FROM s
  UNION ALL SELECT 'num_prescriptions', num_prescriptions::DOUBLE FROM s
  UNION ALL SELECT 'num_lab_tests', num_lab_tests::DOUBLE FROM s
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY column_name
"""

TOP_DIAGNOSES_SQL = "WITH t AS (" + DIAGNOSES_WITH_TITLES_SQL + """)
SELECT icd_code, long_title, count(*) AS count FROM t WHERE long_title IS NOT NULL
GROUP BY 1, 2 ORDER BY count DESC, icd_code, long_title LIMIT 10
"""

TOP_LAB_ITEMS_SQL = "WITH t AS (" + LABS_WITH_LABELS_SQL + """)
SELECT itemid, label, count(*) AS count FROM t WHERE label IS NOT NULL
GROUP BY 1, 2 ORDER BY count DESC, itemid LIMIT 20
"""

TOP_PRESCRIBED_DRUGS_SQL = """
SELECT drug, count(*) AS count FROM prescriptions WHERE drug IS NOT NULL GROUP BY 1 ORDER BY count DESC, drug LIMIT 20
"""

PRESCRIPTION_DURATIONS_SQL = """
SELECT *, (epoch_us(stoptime) - epoch_us(starttime)) / 3600000000.0 AS duration_hours FROM prescriptions
"""

PRESCRIPTION_PROFILE_SQL = """
SELECT count(*) AS prescriptions, count(DISTINCT drug) AS unique_drugs, count(DISTINCT hadm_id) AS admissions,
  count(hadm_id) / count(DISTINCT hadm_id) AS mean_per_admission FROM prescriptions
"""

TOP_PROCEDURES_SQL = """
SELECT p.icd_code, t.long_title, count(*) AS count
FROM procedures_icd p
JOIN (SELECT DISTINCT icd_code, icd_version, long_title FROM d_icd_procedures) t USING (icd_code, icd_version)
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10
"""

_VITALS = f"""
SELECT stay_id, MAP {{{", ".join(f"{k}: '{v}'" for k, v in VITAL_SIGNS.items())}}}[itemid] AS vital_sign, valuenum
FROM chartevents WHERE itemid IN ({", ".join(map(str, VITAL_SIGNS))})
"""

VITALS_PER_STAY_SQL = f"""
SELECT stay_id, vital_sign, avg(valuenum) AS mean, min(valuenum) AS min, max(valuenum) AS max
FROM ({_VITALS}) WHERE stay_id IS NOT NULL GROUP BY 1, 2
"""

VITAL_SIGN_STATS_SQL = f"""
SELECT vital_sign, count(valuenum) AS n, round_even(avg(valuenum), 2) AS mean, round_even(stddev_samp(valuenum), 2) AS std,
  round_even(min(valuenum), 2) AS min, round_even(max(valuenum), 2) AS max
FROM ({_VITALS}) GROUP BY 1
"""
