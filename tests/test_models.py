"""Model jobs: fold laws, held-out quality, one prediction per unlabelled key, written CSV, tree laws."""

from __future__ import annotations

import collections
import csv
import glob
import os
import tempfile

import duckdb
import pytest

from stowage.plans import modelling
from stowage.session import OUTPUT_SETTING
from stowage.sources.manifest import table_path


def _keys(data_dir, table):
    return {r[0] for r in duckdb.connect().execute(
        f"SELECT DISTINCT PassengerId FROM read_parquet('{table_path(data_dir, table)}')").fetchall()}


def test_folds_are_disjoint_balanced_and_repeatable(spark, sf001):
    rows = modelling.stratified_folds(spark, sf001).collect()
    assert {r.PassengerId for r in rows} == _keys(sf001, "passengers_train")
    assert len(rows) == len({r.PassengerId for r in rows})
    labels = dict(duckdb.connect().execute(
        f"SELECT DISTINCT PassengerId, Transported FROM read_parquet('{table_path(sf001, 'passengers_train')}')"
    ).fetchall())
    per = collections.Counter((labels[r.PassengerId], r.fold) for r in rows)
    for cls in (True, False):
        sizes = [per[(cls, f)] for f in range(1, 11)]
        assert max(sizes) - min(sizes) <= 1
    again = {r.PassengerId: r.fold for r in modelling.stratified_folds(spark, sf001).collect()}
    assert again == {r.PassengerId: r.fold for r in rows}


def _least_accuracy(data_dir):
    """What a useful model must reach: 0.03 above the share of the larger class."""
    share, = duckdb.connect().execute(
        f"SELECT avg(t::INT) FROM (SELECT PassengerId, any_value(Transported) AS t FROM read_parquet('{table_path(data_dir, 'passengers_train')}') GROUP BY 1)"
    ).fetchone()
    return max(share, 1 - share) + 0.03


@pytest.mark.parametrize("model", ["forest", "boosting"])
def test_held_out_accuracy_beats_majority(spark, sf001, model):
    r = modelling.holdout_accuracy(spark, sf001, model, num_trees=100).collect()[0]
    assert r.rows > 0
    assert r.accuracy >= r.majority_share + 0.03


def test_forest_predicts_every_unlabelled_passenger_and_writes_csv(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="stowage-pred-"), "predictions")
    pred = modelling.train_forest_predict(spark, sf001, out_path=out, num_trees=100).collect()
    assert {r.PassengerId for r in pred} == _keys(sf001, "passengers_test")
    assert len(pred) == len({r.PassengerId for r in pred})
    assert all(r.Transported is not None for r in pred)
    written = []
    for f in glob.glob(os.path.join(out, "*.csv")):
        with open(f, newline="") as fh:
            reader = csv.reader(fh)
            assert next(reader) == ["PassengerId", "Transported"]
            written += list(reader)
    assert {k for k, _ in written} == {r.PassengerId for r in pred}
    assert {v for _, v in written} <= {"True", "False"}


def test_boosting_predicts_every_unlabelled_passenger_and_writes_csv(spark, sf001):
    out = tempfile.mkdtemp(prefix="stowage-out-")
    spark.conf.set(OUTPUT_SETTING, out)
    try:
        pred = modelling.train_boosting_predict(spark, sf001).collect()
    finally:
        spark.conf.unset(OUTPUT_SETTING)
    (folder,) = glob.glob(os.path.join(out, "predictions-*"))
    written = spark.read.option("header", True).csv(folder).collect()
    assert sorted(map(tuple, written)) == sorted((r.PassengerId, str(r.Transported)) for r in pred)
    assert {r.PassengerId for r in pred} == _keys(sf001, "passengers_test")
    assert all(r.Transported is not None for r in pred)


def test_out_of_bag_accuracy(spark, sf001):
    r = modelling.forest_oob_accuracy(spark, sf001, bags=12).collect()[0]
    assert r.bags == 12 and r.scored + r.never_oob == len(_keys(sf001, "passengers_train"))
    assert r.never_oob > 0 and r.oob_accuracy >= _least_accuracy(sf001)


def test_model_tables(spark, sf0001):
    tables = modelling.build_model_tables(spark, sf0001).collect()
    train, test = ([r for r in tables if r.split == s] for s in ("train", "test"))
    for rows, table in ((train, "passengers_train"), (test, "passengers_test")):
        assert sorted(r.PassengerId for r in rows) == sorted(_keys(sf0001, table))
    assert {r.label for r in train} == {0, 1} and {r.label for r in test} == {None}
    for column, levels in (("HomePlanet", 3), ("Destination", 3), ("Deck", 7), ("Side", 2)):
        assert {r[column].size for r in tables} == {levels} and {r[column].numNonzeros() for r in tables} <= {0, 1}
    vectors = modelling.assemble_features(spark, sf0001)
    assert sorted(r.PassengerId for r in vectors.collect()) == sorted(r.PassengerId for r in train)
    slots = vectors.schema["features"].metadata["ml_attr"]
    assert slots["num_attrs"] == 17 and {a["name"]: a["num_vals"] for a in slots["attrs"]["nominal"]}["HomePlanet"] == 3


def test_cross_validation_folds(spark, sf001):
    rows = {r.fold: r for r in modelling.boosting_cross_validation(spark, sf001).collect()}
    assert set(rows) == set(range(11))
    assert sum(rows[f].rows for f in range(1, 11)) == rows[0].rows
    assert rows[0].accuracy >= _least_accuracy(sf001)
    assert abs(rows[0].accuracy - sum(rows[f].accuracy for f in range(1, 11)) / 10) < 1e-9


def test_planet_tree_and_leaves(spark, sf001):
    pred = modelling.planet_rule_tree(spark, sf001).collect()
    planets = duckdb.connect().execute(
        f"SELECT DISTINCT HomePlanet FROM read_parquet('{table_path(sf001, 'passengers_train')}') WHERE HomePlanet IS NOT NULL"
    ).fetchall()
    assert {r.predicted for r in pred} <= {p[0] for p in planets}
    actual = dict(duckdb.connect().execute(
        f"SELECT DISTINCT PassengerId, HomePlanet FROM read_parquet('{table_path(sf001, 'passengers_train')}')"
    ).fetchall())
    share = collections.Counter(actual[r.PassengerId] for r in pred).most_common(1)[0][1] / len(pred)
    assert sum(r.predicted == actual[r.PassengerId] for r in pred) / len(pred) >= share + 0.10
    leaves = modelling.tree_leaf_profile(spark, sf001).collect()
    assert sum(r.n for r in leaves) == len(pred)
    assert len({r.leaf for r in leaves}) <= 16
    gini = collections.defaultdict(set)
    for r in leaves:
        gini[r.leaf].add(round(r.gini, 12))
    assert all(len(v) == 1 for v in gini.values())
