"""The cleaning recipe on hand-worked rows covering each rule, option and both rule readings."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stowage.plans.cleaning import CleanOptions, clean, prepare
from stowage.sources.manifest import LABELLED_SCHEMA

# Passenger rows made up for the test; each exercises one fill rule or ordering decision.
EDGE_ROWS = """\
0001_01,Mars,False,F/1/P,55 Cancri e,20,False,10,0,0,100,0,Ann A,False
0001_02,Mars,False,F/1/P,TRAPPIST-1e,25,False,10,0,0,300,0,Bo A,True
0001_03,,False,,,,False,10,0,0,,0,,False
0002_01,Earth,False,F/2/S,TRAPPIST-1e,40,False,5,0,0,,0,Cy B,False
0003_01,,False,,,,False,0,0,0,1000,0,Di C,False
0004_01,,True,B/3/P,TRAPPIST-1e,30,False,,0,0,,0,Ed D,True
0005_01,,,G/4/S,TRAPPIST-1e,35,,50,,0,0,0,Fi E,True
0006_01,Earth,False,G/5/P,TRAPPIST-1e,8,False,0,0,,0,0,Gus F,True
0007_01,Earth,False,E/6/S,TRAPPIST-1e,,False,20,0,0,0,,Hal G,False
0007_02,Earth,False,E/6/S,TRAPPIST-1e,,False,30,0,0,0,,Ivy G,False
0008_01,Europa,False,T/0/P,TRAPPIST-1e,50,True,0,900,0,0,0,Jo H,False
0009_10,Earth,False,G/7/P,PSO J318.5-22,0,False,0,80,0,0,0,Kit I,True
0010_01,Earth,False,G/8/S,TRAPPIST-1e,12,False,7,,0,0,0,Lu J,False
0011_01,Earth,False,G/9/P,TRAPPIST-1e,45,False,0,40,0,0,0,Mo K,False
"""


def _value(text, dtype):
    if text == "":
        return None
    name = dtype.simpleString()
    if name == "boolean":
        return text == "True"
    if name == "double":
        return float(text)
    return text


@pytest.fixture(scope="module")
def edge(spark):
    rows = []
    for line in EDGE_ROWS.strip().splitlines():
        fields = line.split(",")
        rows.append(tuple(_value(f, fld.dataType) for f, fld in zip(fields, LABELLED_SCHEMA.fields)))
    return spark.createDataFrame(rows, LABELLED_SCHEMA)


def _by_key(df):
    return {r["PassengerId"]: r.asDict() for r in df.collect()}


def test_prepare_shape(edge):
    p = prepare(edge)
    assert p.columns == [
        "PassengerId", "HomePlanet", "CryoSleep", "Destination", "Age", "VIP", "RoomService", "FoodCourt",
        "ShoppingMall", "Spa", "VRDeck", "Name", "Transported", "TotalExp", "GroupID", "GroupPos", "GroupSize",
        "Deck", "CabinNum", "Side",
    ]
    rows = _by_key(p)
    assert rows["0009_10"]["GroupPos"] == 1 and rows["0009_10"]["GroupSize"] == 1
    assert rows["0010_01"]["GroupID"] == 10
    assert rows["0005_01"]["CryoSleep"] is True


def test_clean_as_coded(edge):
    out = clean(edge)
    assert len(out.columns) == 22
    assert out.schema["Age"].dataType.simpleString() == "bigint"
    r = _by_key(out)
    a = r["0001_03"]
    assert (a["HomePlanet"], a["Deck"], a["CabinNum"], a["Side"], a["Destination"]) == (
        "Mars", "F", "1", "P", "55 Cancri e")
    assert a["Spa"] == 200 and a["TotalExp"] == 210 and a["Age"] == 22 and a["Name"] == "Missing"
    assert r["0002_01"]["Spa"] == 250
    b = r["0003_01"]
    assert (b["HomePlanet"], b["Destination"], b["Deck"], b["CabinNum"], b["Side"], b["Age"]) == (
        "Earth", "TRAPPIST-1e", "F", "Missing", "Missing", 28)
    c = r["0004_01"]
    assert c["HomePlanet"] == "Europa" and c["RoomService"] == 0 and c["Spa"] == 0 and c["NoExpenses"] is True
    d = r["0005_01"]
    assert d["HomePlanet"] == "Earth" and d["CryoSleep"] is True and d["VIP"] is True and d["FoodCourt"] == 0
    assert r["0006_01"]["ShoppingMall"] == 0
    for k, total in (("0007_01", 20), ("0007_02", 30)):
        assert r[k]["VRDeck"] is None and r[k]["TotalExp"] == total and r[k]["Age"] == 26
    assert r["0009_10"]["GroupPos"] == 1 and r["0009_10"]["Alone"] is True
    assert r["0010_01"]["GroupID"] == 10 and r["0010_01"]["FoodCourt"] == 20


def test_clean_as_documented(edge):
    r = _by_key(clean(edge, rules="as_documented"))
    assert r["0003_01"]["Age"] == 31
    d = r["0005_01"]
    assert d["CryoSleep"] is False and d["VIP"] is False and d["FoodCourt"] == 20
    assert r["0007_01"]["Age"] == 26
    e = r["0009_10"]
    assert e["GroupPos"] == 10 and e["GroupSize"] == 10 and e["Alone"] is False
    assert r["0010_01"]["FoodCourt"] == 0


def test_options(edge):
    kept = clean(edge, drop_outliers=True)
    keys = {row["PassengerId"] for row in kept.collect()}
    assert len(keys) == 11 and not {"0006_01", "0008_01", "0009_10"} & keys
    assert {"0003_01", "0010_01"} <= keys
    med = _by_key(clean(edge, expense_strat="median"))
    assert med["0001_03"]["Spa"] == 300 and med["0002_01"]["Spa"] == 300
    mean = _by_key(clean(edge, expense_strat="mean"))
    assert math.isclose(mean["0001_03"]["Spa"], 1400 / 3) and math.isclose(mean["0002_01"]["Spa"], 1400 / 3)
    logged = _by_key(clean(edge, log_transform_exp=True))
    assert math.isclose(logged["0001_03"]["LogSpa"], (math.log(101) + math.log(301)) / 2)
    assert "LogTotalExp" in logged["0001_03"]
    plain = _by_key(clean(edge, proba_imp=False))
    a = plain["0001_03"]
    assert a["HomePlanet"] is None and a["Destination"] is None and a["Spa"] is None and a["Age"] == 26


def test_unknown_strategy_raises():
    with pytest.raises(ValueError):
        CleanOptions(expense_strat="mode")
    with pytest.raises(ValueError):
        CleanOptions(age_strat="group_median")


def test_fills_never_change_known_cells(edge):
    out = _by_key(clean(edge))
    src = _by_key(edge)
    for k, row in src.items():
        for c in ("HomePlanet", "Destination", "Age", "RoomService", "FoodCourt", "Spa", "Name"):
            if row[c] is not None:
                assert out[k][c] == (int(row[c]) if c == "Age" else row[c]), (k, c)


def test_result_is_independent_of_partitioning(edge):
    base = sorted(map(tuple, clean(edge).collect()))
    shuffled = sorted(map(tuple, clean(edge.repartition(5, F.rand(7))).collect()))
    assert base == shuffled
