"""Arriving passengers: a prediction depends on the passenger's row alone, and a restart goes on where it stopped."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stowage.operators.models import hashed_unit
from stowage.plans.modelling import score_arrivals
from stowage.sources.manifest import UNLABELLED_SCHEMA, labelled_manifest, unlabelled_manifest
from stowage.streaming.scoring import fit_scorer, score, scored_passengers, start_scoring


@pytest.fixture(scope="module")
def model(spark, sf001):
    return fit_scorer(labelled_manifest(spark, sf001).where(hashed_unit(F.col("PassengerId"), 5) >= 0.1), max_iter=30)


def test_held_out_accuracy(spark, sf001, model):
    held = labelled_manifest(spark, sf001).where(hashed_unit(F.col("PassengerId"), 5) < 0.1)
    pairs = score(model, held).join(held.select("PassengerId", F.col("Transported").alias("actual")), "PassengerId").collect()
    share = sum(r.actual for r in pairs) / len(pairs)
    assert sum(r.actual == r.Transported for r in pairs) / len(pairs) >= max(share, 1 - share) + 0.03


def test_batches_order_and_restarts_change_nothing(spark, sf001, model):
    work = tempfile.mkdtemp(prefix="stowage-arrivals-")
    stored, out, progress, incoming = (os.path.join(work, d) for d in ("model", "out", "progress", "in"))
    model.write().save(stored)
    # Made up for the test: a passenger without any field and one from a planet that training never saw.
    odd = spark.createDataFrame([("x_01", *[None] * 12), ("y_01", "Pluto", None, "Z/1/Q", "Nowhere", float("nan"), *[None] * 7)], UNLABELLED_SCHEMA)
    arrivals = unlabelled_manifest(spark, sf001).unionByName(odd)
    expected = {r.PassengerId: r.Transported for r in score(model, arrivals).collect()}
    halves = [arrivals.where(hashed_unit(F.col("PassengerId"), 1) < 0.5), arrivals.where(hashed_unit(F.col("PassengerId"), 1) >= 0.4)]
    for k, part in enumerate(reversed(halves)):  # a tenth of the passengers arrives twice
        part.repartition(3).write.parquet(f"{incoming}/drop{k}")
        start_scoring(spark, f"{incoming}/drop*", stored, out, progress, max_files=1).awaitTermination()
    assert spark.read.parquet(out).count() == sum(h.count() for h in halves)
    start_scoring(spark, f"{incoming}/drop*", stored, out, progress).awaitTermination()
    assert spark.read.parquet(out).count() == sum(h.count() for h in halves)
    rows = scored_passengers(spark, out).collect()
    assert len(rows) == len(expected) and {r.PassengerId: r.Transported for r in rows} == expected
    assert None not in expected.values()


def test_job_scores_every_arrival_once(spark, odd_dir):
    rows = score_arrivals(spark, odd_dir, max_iter=5).collect()
    keys = {r.PassengerId for r in unlabelled_manifest(spark, odd_dir).select("PassengerId").collect()}
    assert len(rows) == len(keys) and {r.PassengerId for r in rows} == keys
    assert all(r.Transported is not None for r in rows)
