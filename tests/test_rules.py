"""Fill rules found in a small table, counted by hand."""

from __future__ import annotations

from stowage.operators.rules import association_rules


def test_rules_of_a_small_table(spark):
    rows = [("G", "Earth", "S"), ("G", "Earth", "P"), ("G", "Mars", None), ("G", None, "S"), ("B", "Europa", "S"), ("T", None, "P"), (None, "Mars", "S")]
    df = spark.createDataFrame(rows, "deck string, planet string, side string")
    found = {(r.a, r.a_value, r.b, r.b_value, r.target): tuple(r)[5:] for r in association_rules(df, df.columns).collect()}
    assert found["deck", "G", None, None, "planet"] == ("Earth", 3, 2, 2 / 3, 2 / 5, 1)
    assert found["deck", "G", "side", "S", "planet"] == ("Earth", 1, 1, 1.0, 2 / 5, 1)
    # On side S each planet occurs once: the first by name is taken.
    assert found["side", "S", None, None, "planet"] == ("Earth", 3, 1, 1 / 3, 2 / 5, 1)
    # Nobody on deck T has a known planet, so it offers no rule.
    assert ("deck", "T", None, None, "planet") not in found
    assert all(None not in (a, value) and target not in (a, b) for a, value, b, _, target in found)


def test_no_rules_without_rows(spark):
    df = spark.createDataFrame([], "deck string, planet string")
    assert association_rules(df, df.columns).count() == 0
