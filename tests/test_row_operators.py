"""Row and column operators and scalar expressions, on small hand-built rows with odd values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.columns import band, count_where, part, round_even, row_total, row_total_strict
from stowage.functions.keys import group_number, group_position
from stowage.operators.rows import (
    cast_columns,
    drop_null_rows,
    drop_where,
    incomplete,
    project_columns,
    rename_columns,
    select_by_type,
)

SCHEMA = T.StructType([
    T.StructField("k", T.StringType()),
    T.StructField("flag", T.BooleanType()),
    T.StructField("a", T.DoubleType()),
    T.StructField("b", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
])

ROWS = [
    ("0001_01", True, 1.0, 2.0, "A/1/P"),
    ("0001_02", None, None, 3.0, "A/2"),
    ("0002_10", False, float("nan"), None, None),
    ("0003_00", None, None, None, ""),
    ("0004_01", False, 0.0, 0.0, "G/9/S"),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def _by_key(df, *cols):
    return {r["k"]: tuple(r[c] for c in cols) for r in df.select("k", *cols).collect()}


def test_project_and_rename(small):
    assert project_columns(small, keep=["k", "a"]).columns == ["k", "a"]
    assert project_columns(small, drop=["cabin"]).columns == ["k", "flag", "a", "b"]
    with pytest.raises(KeyError):
        project_columns(small, drop=["nope"])
    assert rename_columns(small, {"a": "x"}).columns == ["k", "flag", "x", "b", "cabin"]
    assert rename_columns(small, prefix="Log", subset=["a", "b"]).columns == ["k", "flag", "Loga", "Logb", "cabin"]
    with pytest.raises(KeyError):
        rename_columns(small, {"nope": "x"})
    assert select_by_type(small, [T.DoubleType]) == ["a", "b"]
    assert select_by_type(small, [T.StringType, T.BooleanType]) == ["k", "flag", "cabin"]


def test_casts(small):
    coded = _by_key(cast_columns(small, {"flag": "boolean", "b": "int"}, null_as={"flag": True}), "flag", "b")
    assert coded["0001_02"] == (True, 3)
    assert coded["0003_00"] == (True, None)
    kept = _by_key(cast_columns(small, {"flag": "boolean"}), "flag")
    assert kept["0001_02"] == (None,)


def test_filters_are_null_safe(small):
    # A NULL rule result never removes a row. Spark orders NaN above every
    # number, so NaN > 0.5 holds; manifest readers turn NaN into NULL first.
    left = drop_where(small, [F.col("a") > 0.5, F.col("cabin").startswith("G")])
    assert sorted(r["k"] for r in left.collect()) == ["0001_02", "0003_00"]
    # NaN counts as missing, like NULL.
    assert sorted(r["k"] for r in drop_null_rows(small, ["a"]).collect()) == ["0001_01", "0004_01"]
    assert sorted(r["k"] for r in drop_null_rows(small).collect()) == ["0001_01", "0004_01"]
    assert sorted(r["k"] for r in incomplete(small).collect()) == ["0001_02", "0002_10", "0003_00"]


def test_row_expressions(small):
    out = small.select(
        "k",
        row_total(["a", "b"]).alias("total"),
        row_total_strict(["a", "b"]).alias("strict"),
        count_where(["flag", "a", "b"], lambda c: c.isNull()).alias("nulls"),
        part("cabin", "/", 0).alias("deck"),
        part("cabin", "/", 2).alias("side"),
    )
    got = {r["k"]: r for r in out.collect()}
    assert got["0001_01"]["total"] == 3.0 and got["0001_01"]["strict"] == 3.0
    assert got["0001_02"]["total"] == 3.0 and got["0001_02"]["strict"] is None
    assert got["0003_00"]["total"] == 0.0 and got["0003_00"]["nulls"] == 3
    # NaN is a value for these sums, as in the source numbers.
    assert math.isnan(got["0002_10"]["total"])
    assert got["0001_02"]["side"] is None and got["0001_02"]["deck"] == "A"
    assert got["0003_00"]["deck"] == "" and got["0002_10"]["deck"] is None


def test_rounding_bands_and_keys(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,), (0.0,), (12.0,), (12.5,), (60.0,), (80.0,), (None,)],
                               "x double")
    idx, label = band("x", [0, 12, 24, 60], ["child", "teen", "adult", "senior"], upper=F.lit(79.0))
    rows = df.select("x", round_even("x").alias("r"), idx.alias("i"), label.alias("l")).collect()
    got = {r["x"]: (r["r"], r["i"], r["l"]) for r in rows}
    assert [got[v][0] for v in (0.5, 1.5, 2.5, -0.5)] == [0.0, 2.0, 2.0, -0.0]
    assert got[0.0][1] is None and got[12.0][2] == "child" and got[12.5][2] == "teen"
    assert got[60.0][2] == "adult" and got[80.0][1] is None and got[None][1] is None
    keys = spark.createDataFrame([("0042_10",), ("0042_00",), ("x_01",)], "k string")
    parsed = {r["k"]: (r["g"], r["p"], r["q"]) for r in keys.select(
        "k", group_number("k").alias("g"), group_position("k").alias("p"),
        group_position("k", strip_all_zeros=False).alias("q")).collect()}
    assert parsed == {"0042_10": (42, 1, 10), "0042_00": (42, None, 0), "x_01": (None, 1, 1)}
