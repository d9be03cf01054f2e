"""medsafe: medication-safety analytics on Spark.

Hospital records and adverse-event reports become patient, admission and drug
summaries; labelled, rebalanced training sets; Spark ML risk models; and audits
(classification metrics, calibration, group fairness, per-feature attributions).
Every public function builds a lazy DataFrame plan; nothing is collected on the
driver except bounded fitted statistics.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
