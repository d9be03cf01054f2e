"""Reference SQL (DuckDB dialect) for the case-seriousness steps and the share-score audit."""

_AGE = r"""(CASE WHEN regexp_extract(lower(trim(age_at_onset)), '(\d+(\.\d+)?)', 1) = '' THEN NULL
  ELSE CAST(regexp_extract(lower(trim(age_at_onset)), '(\d+(\.\d+)?)', 1) AS DOUBLE) END
  / CASE WHEN lower(trim(age_at_onset)) LIKE '%month%' THEN 12.0 WHEN lower(trim(age_at_onset)) LIKE '%week%' THEN 52.0
         WHEN lower(trim(age_at_onset)) LIKE '%day%' THEN 365.0 WHEN lower(trim(age_at_onset)) LIKE '%hour%' THEN 8760.0
         ELSE 1.0 END)"""

CATEGORICAL = ["report_type", "age_group", "sex", "pregnant", "lactating", "drug_role", "drug_name",
               "reaction_event", "outcome", "reporter_country"]
NUMERIC = ["age_onset_years", "body_weight", "drug_total_count", "drug_unique_whodrug", "suspect_drug_count",
           "reaction_total_count", "unique_pt_count", "serious_reaction_count"]

SERIOUS_CASE_LABELS_SQL = """
SELECT safety_report_id, serious, CASE WHEN serious = 'Yes' THEN 1 ELSE 0 END AS target_serious
FROM case_reports WHERE serious IN ('Yes', 'No')"""

CASE_ONSET_AGE_YEARS_SQL = f"SELECT safety_report_id, age_at_onset, {_AGE} AS age_onset_years FROM case_reports"

REPORT_DRUG_COUNTS_SQL = """
SELECT safety_report_id, count(*) AS drug_total_count, count(DISTINCT drug_name) AS drug_unique_whodrug,
  count(*) FILTER (WHERE lower(drug_role) LIKE '%suspect%') AS suspect_drug_count
FROM case_drugs WHERE safety_report_id IS NOT NULL GROUP BY 1"""

REPORT_REACTION_COUNTS_SQL = """
SELECT safety_report_id, count(*) AS reaction_total_count, count(DISTINCT pt) AS unique_pt_count,
  count(*) FILTER (WHERE serious = 'Yes') AS serious_reaction_count
FROM case_reactions WHERE safety_report_id IS NOT NULL GROUP BY 1"""

DATASET_CTE = f"""WITH d AS ({REPORT_DRUG_COUNTS_SQL}), r AS ({REPORT_REACTION_COUNTS_SQL}),
dataset AS (
  SELECT c.safety_report_id, {", ".join("c." + x for x in CATEGORICAL)},
    {_AGE} AS age_onset_years, c.body_weight_kg AS body_weight,
    coalesce(d.drug_total_count, 0) AS drug_total_count, coalesce(d.drug_unique_whodrug, 0) AS drug_unique_whodrug,
    coalesce(d.suspect_drug_count, 0) AS suspect_drug_count, coalesce(r.reaction_total_count, 0) AS reaction_total_count,
    coalesce(r.unique_pt_count, 0) AS unique_pt_count, coalesce(r.serious_reaction_count, 0) AS serious_reaction_count,
    CASE WHEN c.serious = 'Yes' THEN 1 ELSE 0 END AS target_serious, c.date_received
  FROM case_reports c LEFT JOIN d USING (safety_report_id) LEFT JOIN r USING (safety_report_id)
  WHERE c.serious IN ('Yes', 'No')
),
scored AS (
  SELECT *, target_serious AS label,
    CASE WHEN reaction_total_count > 0 THEN serious_reaction_count / reaction_total_count ELSE 0.0 END AS score,
    CASE WHEN date_received >= DATE '2024-01-01' THEN 'test' WHEN date_received >= DATE '2023-09-01' THEN 'validation'
         WHEN date_received IS NOT NULL THEN 'train' END AS split
  FROM dataset
)"""

SERIOUSNESS_DATASET_SQL = DATASET_CTE + "\nSELECT * EXCLUDE (date_received) FROM dataset"

_modes = ",\n".join(
    f"(SELECT {c} FROM dataset WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
    for c in CATEGORICAL)
CASE_MODE_IMPUTATION_SQL = DATASET_CTE + f""", modes AS (SELECT {_modes})
SELECT d.safety_report_id, {", ".join(f"coalesce(d.{c}, m.{c}) AS {c}" for c in CATEGORICAL)} FROM dataset d, modes m"""

CASE_NUMERIC_IMPUTATION_SQL = DATASET_CTE + f"""
SELECT safety_report_id, {", ".join(f"coalesce({c}::DOUBLE, quantile_cont({c}::DOUBLE, 0.5) OVER ()) AS {c}" for c in NUMERIC)}
FROM dataset"""

CLASS_WEIGHTS_SQL = DATASET_CTE + """, c AS (SELECT target_serious, count(*) AS n FROM dataset GROUP BY 1),
t AS (SELECT sum(n) AS total, count(*) AS k, max(n) FILTER (WHERE target_serious = 1) AS n1,
             max(n) FILTER (WHERE target_serious = 0) AS n0 FROM c)
SELECT target_serious, n, total / (k * n) AS weight, (total / (k * n1)) / (total / (k * n0)) AS scale_pos_weight FROM c, t"""

# ---------------------------------------------------------------- metrics of the share score

_CUM = DATASET_CTE + """,
sc AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM scored GROUP BY 1),
cum AS (
  SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS cum_pos, sum(neg) OVER (ORDER BY score DESC) AS cum_neg,
    sum(pos) OVER () AS P, sum(neg) OVER () AS Q FROM sc
)"""

CONFUSION_MATRIX_SQL = DATASET_CTE + """
SELECT count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn, count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
  count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp FROM scored"""

THRESHOLD_METRICS_SQL = "WITH cm AS (" + CONFUSION_MATRIX_SQL.replace("WITH d AS", "SELECT * FROM (WITH d AS", 1) + """))
SELECT coalesce((tp + tn)::DOUBLE / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
  coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
  coalesce((coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) + coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0))
    / nullif((CASE WHEN tp + fn > 0 THEN 1 ELSE 0 END) + (CASE WHEN tn + fp > 0 THEN 1 ELSE 0 END), 0), 0) AS balanced_accuracy,
  coalesce((tp::DOUBLE * tn - fp::DOUBLE * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
FROM cm"""

ROC_CURVE_SQL = _CUM + """
SELECT NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT score, CASE WHEN Q > 0 THEN cum_neg / Q END, CASE WHEN P > 0 THEN cum_pos / P END FROM cum"""

ROC_AUC_SQL = _CUM + """
SELECT any_value(P) AS positives, any_value(Q) AS negatives,
  CASE WHEN any_value(P) > 0 AND any_value(Q) > 0 THEN sum(neg * (cum_pos - pos / 2.0)) / (any_value(P) * any_value(Q)) END AS auc
FROM cum"""

PR_CURVE_SQL = _CUM + """
SELECT score AS threshold, cum_pos / (cum_pos + cum_neg) AS precision, CASE WHEN P > 0 THEN cum_pos / P END AS recall FROM cum
UNION ALL SELECT NULL, 1.0, 0.0"""

AVERAGE_PRECISION_SQL = _CUM + """
SELECT CASE WHEN any_value(P) > 0 THEN sum(pos * cum_pos / (cum_pos + cum_neg)) / any_value(P) END AS average_precision FROM cum"""

LOG_LOSS_SQL = DATASET_CTE + """
SELECT count(*) AS n, avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
  + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss FROM scored"""

CALIBRATION_CURVE_SQL = DATASET_CTE + """
SELECT (""" + " + ".join(f"(CASE WHEN score >= {i} * (1.0 / 10) THEN 1 ELSE 0 END)" for i in range(1, 10)) + """)::INTEGER AS bin,
  count(*) AS n, avg(score) AS mean_score, avg(label) AS mean_label FROM scored GROUP BY 1"""

BEST_THRESHOLD_SQL = DATASET_CTE.replace("FROM dataset\n)", "FROM dataset\n), v AS (SELECT * FROM scored WHERE split = 'validation')") + """,
sc AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM v GROUP BY 1),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn, sum(pos) OVER () AS P FROM sc),
pts AS (SELECT score, cp / (cp + cn) AS p, cp / P AS r FROM cum WHERE P > 0),
best AS (SELECT score, 2 * p * r / (p + r + 1e-8) AS f1, p, r FROM pts ORDER BY 2 * p * r / (p + r + 1e-8) DESC, score LIMIT 1)
SELECT coalesce(b.score, 0.5) AS threshold, b.f1, b.p AS precision, b.r AS recall FROM (SELECT 1) one LEFT JOIN best b ON true"""
