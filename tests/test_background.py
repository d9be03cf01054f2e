"""Explanations against a background sample, and ensembles cut to their first rounds. All rows are made up."""

from __future__ import annotations

import itertools
import math
import tempfile

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from medsafe.plans.features import background_sample
from medsafe.plans.models import Bundle, first_rounds

NAMES = ["x1", "x2", "x3", "x4"]


@pytest.fixture(scope="module")
def rows(spark):
    x = np.random.default_rng(7).normal(size=(260, 3))
    made = [(i, float(a), float(b), float(c), 1.0, float(a * b + c > 0)) for i, (a, b, c) in enumerate(x)]
    return spark.createDataFrame(made, "id long, x1 double, x2 double, x3 double, x4 double, label double").cache()


def _fit(rows, rounds, depth=3):
    gbt = GBTClassifier(maxIter=rounds, maxDepth=depth, subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=5)
    return Pipeline(stages=[VectorAssembler(inputCols=NAMES, outputCol="features"), gbt]).fit(rows)


@pytest.fixture(scope="module")
def bundle(spark, rows):
    made = Bundle(_fit(rows, 6), {"feature_names": NAMES}, background=background_sample(rows, "id", 15).select("id", *NAMES))
    return Bundle.load(spark, made.save(spark, tempfile.mkdtemp(prefix="bundle-")).path)


@pytest.mark.parametrize("rounds", [1, 4])
def test_first_rounds_equal_a_shorter_fit(spark, rows, rounds):
    long, short = _fit(rows, 7), _fit(rows, rounds)
    cut = PipelineModel([long.stages[0], first_rounds(long.stages[-1], rounds)])
    path = tempfile.mkdtemp(prefix="cut-")
    cut.write().overwrite().save(path)

    def scores(model):
        return [r["probability"][1] for r in model.transform(rows).orderBy("id").collect()]

    assert scores(cut) == scores(short) == scores(PipelineModel.load(path))
    assert cut.stages[-1].featureImportances == short.stages[-1].featureImportances
