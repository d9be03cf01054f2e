"""Disproportionality of drug-reaction pairs, from distinct report counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medsafe.functions.text import normalize_term
from medsafe.plans.drug_safety import Extracts, primary_suspects
from medsafe.session import materialize, work_path
from medsafe.sources.tables import load


def pair_signals(ex: Extracts) -> DataFrame:
    """Per suspect drug and reaction reported together: report counts, and how far they exceed what the margins suggest.

    ``prr`` is the reaction's share among reports with the drug over its share among those without, ``ror``
    the odds ratio of the same table; null where a divisor is 0. Each report counts once
    however often its lines repeat, and only reports with both a suspect drug and a reaction count.
    """
    drugs = primary_suspects(ex.drug()).where("primaryid is not null").select("primaryid", normalize_term("drugname").alias("drugname")).distinct()
    reactions = ex.reac().where("primaryid is not null and pt is not null").select("primaryid", normalize_term("pt").alias("pt")).distinct()
    together = materialize(
        drugs.groupBy("primaryid").agg(F.collect_list("drugname").alias("drugs"))
        .join(reactions.groupBy("primaryid").agg(F.collect_list("pt").alias("reactions")), "primaryid")
    )
    n_drug = together.select(F.explode("drugs").alias("drugname")).groupBy("drugname").agg(F.count(F.lit(1)).alias("n_drug"))
    n_reaction = together.select(F.explode("reactions").alias("pt")).groupBy("pt").agg(F.count(F.lit(1)).alias("n_reaction"))
    pairs = together.select(F.explode("drugs").alias("drugname"), "reactions").select("drugname", F.explode("reactions").alias("pt"))
    counted = pairs.groupBy("drugname", "pt").agg(F.count(F.lit(1)).alias("n_pair")).join(n_drug, "drugname").join(n_reaction, "pt")
    both, drug, reaction, every = (F.col(c).cast("double") for c in ("n_pair", "n_drug", "n_reaction", "n_reports"))
    prr = F.try_divide(both / drug, F.try_divide(reaction - both, every - drug))
    ror = F.try_divide(both * (every - drug - reaction + both), (drug - both) * (reaction - both))
    return counted.withColumn("n_reports", F.lit(together.count())).select(
        "drugname", "pt", "n_pair", "n_drug", "n_reaction", F.col("n_reports").cast("long").alias("n_reports"), prr.alias("prr"), ror.alias("ror"))


def adverse_event_signal_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the signals of all drug-reaction pairs of the extract release."""
    out = out_dir or work_path(spark, "adverse_event_signals")
    pair_signals(Extracts(load(spark, base, "ae_extract_lines"))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
