"""Order statistics and densities of keys with many distinct values, against plain Python."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from stowage.operators import distributions, quantiles


@pytest.mark.parametrize("together", [0, 10_000])
def test_quantiles_of_hot_small_and_missing_keys(spark, monkeypatch, together):
    monkeypatch.setattr(quantiles, "VALUES_TOGETHER", together)
    rng = random.Random(3)
    made = [("hot", rng.choice([rng.gauss(0, 9), 1.0])) for _ in range(4000)] + [("one", 5.0), ("two", 1.0), ("two", 4.0)]
    made += [(None, 2.0), (None, 8.0), ("one", None), ("nothing", None), ("tie", 3.0), ("tie", 3.0), ("tie", 9.0)]
    table = spark.createDataFrame(made, "k string, x double").repartition(9)
    got = {r.k: r for r in quantiles.exact_quantiles(table, ["k"], {"least": 0, "mid": 0.5, "high": 0.9, "most": 1}).collect()}
    known = {k: sorted(x for key, x in made if key == k and x is not None) for k in ("hot", "one", "two", "tie", None)}
    assert set(got) == set(known)
    for k, values in known.items():
        at = 0.9 * (len(values) - 1)
        high = values[math.floor(at)] + (at - math.floor(at)) * (values[math.ceil(at)] - values[math.floor(at)])
        assert tuple(got[k])[1:] == pytest.approx((len(values), values[0], statistics.median(values), high, values[-1]))


def test_rank_outside_the_key_gives_null(spark):
    table = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("b", 2.0)], "k string, x double")
    got = quantiles.order_statistics(table, ["k"], {"second": F.lit(1)}).collect()
    assert {tuple(r) for r in got} == {("a", 1, None), ("b", 2, 2.0)}


def test_density_on_a_grid_is_close_to_own_kernels(spark, monkeypatch):
    rng = random.Random(8)
    table = spark.createDataFrame([("a", rng.gauss(rng.choice([0, 5]), 1)) for _ in range(3000)], "k string, x double")
    density = lambda: {r.point: r.density for r in distributions.gaussian_kde(table, ["k"], points=60, cut=3.0).collect()}
    own = density()
    monkeypatch.setattr(distributions, "OWN_KERNELS", 10)
    gridded = density()
    deviation = statistics.stdev(r.x for r in table.collect())
    kernel = 1 / (math.sqrt(2 * math.pi) * deviation * 3000 ** -0.2)
    error = max(abs(own[k] - gridded[k]) for k in own)
    assert 0 < error <= kernel / (8 * distributions.CELLS_PER_BANDWIDTH ** 2)
