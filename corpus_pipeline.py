"""A training-data pipeline: each stage works on all that the stage before it kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medsafe.llm import decontamination, mixing, secrets, similarity, toxicity
from medsafe.llm.queries import TOXIC
from medsafe.llm.storage import small_batches
from medsafe.llm.words import fresh_name
from medsafe.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject; it learns from the labelled ones among ``docs``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.learn(toxicity.labelled_for_training(docs, labels))
    score = fresh_name(docs, "toxicity")
    return docs.withColumn(score, toxicity.toxicity_score(model)("text")).where(F.col(score) < TOXIC).drop(score)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: four fifths of their runs of five words are the same."""
    return similarity.without_copies(docs, length=5, percent=80)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the benchmark passages in them."""
    return _measured(decontamination.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with markers in place of secrets."""
    return _measured(secrets.without_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as drawn for training, with their pass, block and place."""
    return mixing.mixed_sources(docs)


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("benchmark passages", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "_"))
        with small_batches(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
