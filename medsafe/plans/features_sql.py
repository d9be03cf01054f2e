"""Reference SQL (DuckDB dialect) for the patient feature steps, over views named after the tables."""

from medsafe.plans.drug_safety_sql import LOOKUP_CTE, _norm
from medsafe.plans.features import MODEL_LAB_PANEL
from medsafe.plans.hospital import KEY_LABS

_KEY_MAP = "MAP {" + ", ".join(f"{k}: '{v}'" for k, v in KEY_LABS.items()) + "}"
_PANEL = ", ".join(f"'{x}'" for x in MODEL_LAB_PANEL)
LABS = [("Creatinine", "lab_creatinine"), ("Hemoglobin", "lab_hemoglobin"),
        ("Platelet Count", "lab_platelet_count"), ("White Blood Cells", "lab_white_blood_cells")]
EXPOSURE = ["num_drugs", "mean_adr_rate", "max_adr_rate", "std_adr_rate", "mean_severe_rate", "max_severe_rate",
            "num_high_risk_drugs", "polypharmacy_flag", "major_polypharmacy_flag"]

EXPOSURE_CTE = LOOKUP_CTE + f""",
signals AS (
  SELECT p.subject_id, p.hadm_id, p.pharmacy_id, p.drug, coalesce({_norm('p.drug')}, '') AS drug_normalized,
         coalesce(l.adr_rate, 0.0) AS adr_rate, coalesce(l.severe_rate, 0.0) AS severe_rate,
         CASE WHEN coalesce(l.adr_rate, 0.0) > 0.1 THEN 1 ELSE 0 END AS high_risk_drug
  FROM prescriptions p LEFT JOIN lookup l ON coalesce({_norm('p.drug')}, '') = l.name_key
),
exposure AS (
  SELECT subject_id, hadm_id, count(pharmacy_id) AS num_drugs, avg(adr_rate) AS mean_adr_rate,
    max(adr_rate) AS max_adr_rate, coalesce(stddev_samp(adr_rate), 0.0) AS std_adr_rate,
    avg(severe_rate) AS mean_severe_rate, max(severe_rate) AS max_severe_rate,
    sum(high_risk_drug) AS num_high_risk_drugs,
    CASE WHEN count(pharmacy_id) >= 5 THEN 1 ELSE 0 END AS polypharmacy_flag,
    CASE WHEN count(pharmacy_id) >= 10 THEN 1 ELSE 0 END AS major_polypharmacy_flag
  FROM signals WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL GROUP BY 1, 2
),
exposure_mean AS (
  SELECT subject_id, {", ".join(f"avg({c}) AS {c}" for c in EXPOSURE)} FROM exposure GROUP BY 1
)"""

LAB_CTE = f"""
key_labs AS (
  SELECT l.labevent_id, l.subject_id, l.hadm_id, l.itemid, l.charttime, l.valuenum, d.label,
         {_KEY_MAP}[l.itemid] AS lab_name
  FROM labevents l LEFT JOIN d_labitems d ON l.itemid = d.itemid
  WHERE l.itemid IN ({", ".join(str(k) for k in KEY_LABS)})
),
latest AS (
  SELECT subject_id, hadm_id, label, max(CASE WHEN k = 1 THEN valuenum END) AS latest_value FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id, label
      ORDER BY (valuenum IS NULL), charttime DESC NULLS LAST, labevent_id DESC, valuenum DESC) AS k
    FROM key_labs WHERE lab_name IN ({_PANEL}) AND hadm_id IS NOT NULL AND label IS NOT NULL
  ) GROUP BY 1, 2, 3
),
panel AS (
  SELECT subject_id, hadm_id, {", ".join(f"max(CASE WHEN label = '{lb}' THEN latest_value END) AS {c}" for lb, c in LABS)}
  FROM latest WHERE latest_value IS NOT NULL GROUP BY 1, 2
),
patient_panel AS (
  SELECT subject_id, {", ".join(f"avg({c}) AS {c}" for _, c in LABS)} FROM panel GROUP BY 1
),
with_labs AS (
  SELECT p.subject_id, {", ".join(f"pp.{c}" for _, c in LABS)} FROM patients p LEFT JOIN patient_panel pp USING (subject_id)
),
cuts AS (
  SELECT {", ".join(f"quantile_cont({c}, 0.01) AS lo_{c}, quantile_cont({c}, 0.99) AS hi_{c}" for _, c in LABS[:3])} FROM with_labs
),
flags AS (
  SELECT w.subject_id, {", ".join(f"CASE WHEN w.{c} > hi_{c} OR w.{c} < lo_{c} THEN 1 ELSE 0 END AS flag_{c}" for _, c in LABS[:3])}
  FROM with_labs w, cuts
)"""

PRESCRIPTION_DRUG_SIGNALS_SQL = EXPOSURE_CTE + "\nSELECT * FROM signals"
DRUG_EXPOSURE_SQL = EXPOSURE_CTE + "\nSELECT * FROM exposure"
PATIENT_EXPOSURE_MEAN_SQL = EXPOSURE_CTE + "\nSELECT * FROM exposure_mean"
LATEST_LAB_VALUES_SQL = "WITH " + LAB_CTE + "\nSELECT * FROM latest"
LAB_PANEL_WIDE_SQL = "WITH " + LAB_CTE + "\nSELECT * FROM panel"
PATIENT_LAB_PANEL_SQL = "WITH " + LAB_CTE + "\nSELECT * FROM patient_panel"
LAB_EXTREME_FLAGS_SQL = "WITH " + LAB_CTE + "\nSELECT * FROM flags"

RULE_RISK_LABEL_SQL = EXPOSURE_CTE + "," + LAB_CTE + """,
pts AS (
  SELECT p.subject_id,
    (CASE WHEN e.mean_adr_rate > 0.1 THEN 3 ELSE 0 END) + (CASE WHEN e.max_adr_rate > 0.15 THEN 2 ELSE 0 END)
    + (CASE WHEN e.num_drugs >= 5 THEN 2 ELSE 0 END) + (CASE WHEN e.num_drugs >= 10 THEN 2 ELSE 0 END)
    + (CASE WHEN p.anchor_age > 65 THEN 1 ELSE 0 END)
    + coalesce(f.flag_lab_creatinine, 0) + coalesce(f.flag_lab_hemoglobin, 0) + coalesce(f.flag_lab_platelet_count, 0) AS points
  FROM patients p LEFT JOIN exposure_mean e USING (subject_id) LEFT JOIN flags f USING (subject_id)
)
SELECT subject_id, points::INTEGER AS points, CASE WHEN points >= 4 THEN 1 ELSE 0 END AS ADR_flag FROM pts"""

PATIENT_AGE_GROUPS_SQL = """
SELECT subject_id, anchor_age,
  CASE WHEN anchor_age IS NULL THEN NULL WHEN anchor_age < 40 THEN '<40' WHEN anchor_age <= 60 THEN '40-60' ELSE '>60' END AS age_group
FROM patients"""

GENDER_ENCODING_SQL = """
SELECT subject_id, gender, (dense_rank() OVER (ORDER BY coalesce(gender, 'nan')) - 1)::INTEGER AS gender_code FROM patients"""

LAB_MEDIAN_IMPUTATION_SQL = "WITH " + LAB_CTE + f"""
SELECT subject_id, {", ".join(f"coalesce({c}, quantile_cont({c}, 0.5) OVER ()) AS {c}" for _, c in LABS)} FROM with_labs"""

AUDIT_TAIL_ROWS_SQL = """
SELECT subject_id, gender, anchor_age, anchor_year, anchor_year_group, dod FROM (
  SELECT *, row_number() OVER (ORDER BY subject_id) AS pos, count(*) OVER () AS n FROM patients
) WHERE pos > n - floor(0.15 * n)"""
