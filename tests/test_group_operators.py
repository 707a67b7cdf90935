"""Facts of travel groups taken where the rows lie: right for large groups too, without a second shuffle of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stowage.operators import groups
from stowage.plans.cleaning import by_group, prepare
from stowage.sources.manifest import labelled_manifest

# Made up for the test: a group of 40 rows, many of two, one of one, and rows without a group; values repeat and may be missing.
ROWS = (
    [("big", f"b{i:02d}", [None, "x", "y", "y"][i % 4], float(i % 7)) for i in range(40)]
    + [(f"g{i // 2:02d}", f"s{i:02d}", ["q", "p", None][i % 3], float(i)) for i in range(30)]
    + [("alone", "z", None, None), (None, "n1", "x", 1.0), (None, "n2", "x", 2.0)]
)


@pytest.mark.parametrize("large", [10, 1000])
def test_gathered_facts_and_modes_equal_keyed_ones(spark, monkeypatch, large):
    monkeypatch.setattr(groups, "LARGE_GROUP", large)
    df = spark.createDataFrame(ROWS, "g string, id string, v string, x double")
    assert groups.large_groups(df, "g") == (["big"] if large == 10 else [], len(ROWS))
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 20)
    placed = groups.gathered(df, "g", "id")
    assert placed.rdd.getNumPartitions() == 1 + len(ROWS) // 20
    assert placed.where("g = 'big'").select(groups.SPREAD).distinct().count() > 1 or large == 1000
    aggs = {"mean": F.avg("x"), "middle": F.median("x")}
    found = groups.with_gathered_modes(groups.with_gathered_facts(placed, "g", aggs), "g", ["v"], "id")
    wanted = groups.with_group_stats(df, "g", aggs).join(groups.group_modes(df, "g", ["v"], "id"), "g", "left")
    columns = ["id", "mean", "middle", "_rows", "mode_v"]
    known = found.where("g IS NOT NULL").select(columns)
    assert sorted(known.collect()) == sorted(wanted.where("g IS NOT NULL").select(columns).collect())
    assert {tuple(r) for r in found.where("g IS NULL").select(columns[1:]).collect()} == {(None,) * 4}


def test_group_sizes_need_no_second_shuffle_of_the_rows(spark, sf0001):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        rows = prepare(by_group(labelled_manifest(spark, sf0001, distinct=False)))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
