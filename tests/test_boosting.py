"""The booster against MLlib's, which grows the same trees, and models fitted side by side against single ones."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from stowage.operators.models import assemble, boosting, hashed_unit, probability_of_one


def _made(spark, values):
    """Rows made up for the test, with at most ``values`` values of their first feature."""
    u = lambda salt: hashed_unit(F.col("id"), salt)
    made = spark.range(3000).select("id", (F.floor(u(1) * values) * 50 / values).alias("a"), F.floor(u(2) * 9).alias("b"), F.floor(u(3) * 5).alias("c"),
                                    (F.col("id") % 3 + 1).cast("int").alias("fold"))
    label = (F.sin("a") + F.col("b") / 9 + F.when(F.col("c").isin(1, 4), 1.0).otherwise(0.0) + hashed_unit(F.col("id"), 4) > 1.4)
    return assemble(made.withColumn("y", label), ["a", "b", "c"], "y", keep=["id", "fold"], categorical={"c": 5}).cache()


@pytest.fixture(scope="module")
def rows(spark):
    return _made(spark, 150)


def _chances(model, rows):
    return {r[0]: r[1] for r in model.transform(rows).select("id", probability_of_one()).collect()}


@pytest.mark.parametrize("values", [150, 100_000])
def test_same_trees_as_mllib(spark, values):
    rows = _made(spark, values)
    theirs = GBTClassifier(maxIter=10, stepSize=0.075, maxDepth=4, minInstancesPerNode=6, maxBins=255, seed=123).fit(rows)
    assert _chances(boosting(max_iter=10).fit(rows), rows) == pytest.approx(_chances(theirs, rows), abs=1e-9)


def test_folds_share_their_passes(spark, rows, monkeypatch):
    passes = []
    monkeypatch.setattr("pyspark.RDD.collect", lambda rdd, collect=type(rows.rdd).collect: passes.append(1) or collect(rdd))
    models = boosting(max_iter=5).fit_folds(rows, 3)
    assert len(passes) == 5 * 4  # one per round and level, however many folds
    for fold, model in enumerate(models, start=1):
        alone = boosting(max_iter=5).fit(rows.where(F.col("fold") != fold))
        assert _chances(model, rows) == pytest.approx(_chances(alone, rows), abs=1e-9)


def test_stored_model_predicts_the_same(spark, rows, tmp_path):
    model = PipelineModel([boosting(max_iter=3).fit(rows)])
    model.write().save(str(tmp_path / "model"))
    assert _chances(PipelineModel.load(str(tmp_path / "model")), rows) == _chances(model, rows)
