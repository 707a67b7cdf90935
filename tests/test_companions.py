"""Jobs on companions and whole-table reports, against plain Python over the same rows."""

from __future__ import annotations

import collections

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stowage.operators import groups
from stowage.operators.profile import pearson
from stowage.plans import  ingest, modelling, profile
from stowage.sources.manifest import SPEND, labelled_manifest


@pytest.fixture(scope="module")
def passengers(spark, sf001):
    return sorted((r.asDict() for r in labelled_manifest(spark, sf001).collect()), key=lambda r: r["PassengerId"])


def _groups(rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r["PassengerId"].split("_")[0]].append(r)
    return groups.values()


def test_reports(spark, sf001, passengers):
    first = profile.first_passengers(spark, sf001).collect()
    assert [r.PassengerId for r in first] == [r["PassengerId"] for r in passengers[:5]]
    decks = profile.amenity_by_deck(spark, sf001).collect()
    assert {r.amenity for r in decks} == set(SPEND)
    assert all(sum(r[d] for r in decks) == pytest.approx(1) for d in "ABCDEFG")
    for r in ingest.reconcile_exports(spark, sf001).collect():
        assert r.lines == r.empty + r.rejected + r.valid + (r.labelled is not None) and r.passengers <= r.valid
    catalog = {r.feature: r for r in modelling.feature_catalog(spark, sf001).collect()}
    assert len(catalog) == 17 and catalog["Alone"].levels == 2 and catalog["Age"].levels is None


def test_unseen_values_are_counted_before_they_are_looked_up(spark, tmp_path):
    # Passengers made up for the test: two destinations are new, and one row comes twice.
    def passenger(i, destination):
        return {"PassengerId": f"{i:04d}_01", "HomePlanet": "Earth", "CryoSleep": False, "Cabin": f"F/{i}/S", "Destination": destination,
                "Age": 30.0, "VIP": False, **{c: 1.0 for c in SPEND}, "Name": "Ada"}

    known = [passenger(i, d) | {"Transported": True} for i, d in enumerate(["TRAPPIST-1e", "55 Cancri e", None])]
    asked = [passenger(i, d) for i, d in enumerate(["Vega", "Vega", "vega", "55 Cancri e", None, "TRAPPIST-1e", ""])]
    for name, rows in (("train", known), ("test", [*asked, asked[0]])):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"passengers_{name}.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        catalog = modelling.feature_catalog(spark, str(tmp_path))
        plan = catalog._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    got = {r.feature: (r.levels, r.unseen) for r in catalog.collect()}
    assert got["Destination"] == (2, 4) and got["HomePlanet"] == (1, 0) and got["Age"] == (None, None)
    moved = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(column" in line and "value" in line]
    assert moved and all("HashAggregate" in below for below in moved)


def test_predictions_from_exports(spark, sf001):
    rows = modelling.predict_from_exports(spark, sf001, max_iter=3).collect()
    asked = {r.PassengerId for r in ingest.ingest_passenger_files(spark, sf001).where("NOT labelled").collect()}
    assert {r.PassengerId for r in rows} == asked and len(rows) == len(asked)
    assert all(r.Transported is not None for r in rows)


def test_constant_columns_have_no_correlation(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(1.0, 2.0, 0.0), (2.0, 4.0, 0.0), (3.0, 5.0, 0.0)], "a double, b double, flat double")
    r = rows.agg(pearson(F.col("a"), F.col("b"))["r"].alias("ab"), pearson(F.col("a"), F.col("flat"))["r"].alias("flat")).first()
    assert r.ab == pytest.approx(0.98198, abs=1e-5) and r.flat is None
