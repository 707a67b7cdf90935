"""Distribution jobs without an exact SQL statement: checked by their laws and by brute force."""

from __future__ import annotations

import collections
import contextlib
import io
import math

import duckdb

from stowage.plans import distributions
from stowage.sources.manifest import table_path


def _passengers(data_dir):
    con = duckdb.connect()
    return con.execute(
        f"""SELECT PassengerId, split_part(Cabin, '/', 1) AS deck, RoomService, FoodCourt, ShoppingMall, Spa, VRDeck
            FROM read_parquet('{table_path(data_dir, "passengers_train")}')
            QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1"""
    ).fetchall()


def test_point_sample_is_bounded_repeatable_and_not_key_order(spark, sf001):
    a = distributions.point_sample(spark, sf001, m=50)
    rows = a.collect()
    per_deck = collections.Counter(r.deck for r in rows)
    truth = collections.Counter((r[1] if r[1] != "" else r[1]) for r in _passengers(sf001))
    for deck, n in truth.items():
        assert per_deck[deck] == min(50, n)
    again = {r.PassengerId for r in distributions.point_sample(spark, sf001, m=50).collect()}
    assert again == {r.PassengerId for r in rows}
    first_keys = sorted(r[0] for r in _passengers(sf001) if r[1] == "F")[:50]
    assert {r.PassengerId for r in rows if r.deck == "F"} != set(first_keys)


def test_point_sample_plan_limits_before_the_shuffle(spark, sf001):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        distributions.point_sample(spark, sf001, m=50).explain()
    assert "WindowGroupLimit" in buf.getvalue()


def test_approx_quantiles_are_observed_values_within_rank_error(spark, sf001):
    got = distributions.approx_spend_quantiles(spark, sf001).collect()
    values = collections.defaultdict(list)
    cols = ["RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck"]
    for r in _passengers(sf001):
        if r[1] is None:
            continue
        for i, c in enumerate(cols):
            v = r[2 + i]
            if v is not None and not math.isnan(v):
                values[(r[1], c)].append(v)
    assert len(got) == len(values) * 5
    for row in got:
        vs = sorted(values[(row.deck, row.column)])
        n = len(vs)
        assert row.n == n and row.value in set(vs)
        below = sum(1 for v in vs if v < row.value)
        at_most = sum(1 for v in vs if v <= row.value)
        target = row.q * n
        assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def test_violin_densities_integrate_to_one(spark, sf001):
    rows = distributions.violin_profile(spark, sf001).collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r.age_band, r.Transported)].append((r.point, r.x, r.density))
    assert groups
    for pts in groups.values():
        pts.sort()
        step = pts[1][1] - pts[0][1]
        area = sum(d for _, _, d in pts) * step
        assert 0.9 < area < 1.01


def test_age_density_integrates_to_one_over_both_classes(spark, sf001):
    rows = distributions.age_density_by_class(spark, sf001).collect()
    total = 0.0
    for cls in (True, False):
        pts = sorted((r.point, r.x, r.density) for r in rows if r["class"] is cls)
        assert len(pts) == 200
        total += sum(d for _, _, d in pts) * (pts[1][1] - pts[0][1])
    assert 0.97 < total < 1.01
