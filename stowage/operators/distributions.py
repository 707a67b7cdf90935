"""Distribution operators: the tables behind histograms, densities, box and pair plots.

Each returns counts or densities as a long DataFrame. The heavy input is only
ever aggregated (by key, or to distinct values with counts); ranges, quartiles
and bandwidths are small keyed aggregates joined back. Kernel densities are
evaluated from (key, value, count) triples, so their cost grows with the
number of distinct values, not rows, and each distinct value contributes to a
fixed number of grid points.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.operators.groups import join_few_keys
from stowage.operators.quantiles import exact_quantiles
from stowage.operators.scalars import attach_scalars
from stowage.session import cut_lineage

#: Different values of a key up to which each has its own kernel; more are first put on a grid.
OWN_KERNELS = 5_000
#: Grid cells per bandwidth. Sharing a value between its two neighbours on the grid changes a density by at
#: most 1 / (8 * cells ** 2) of the height of a single kernel.
CELLS_PER_BANDWIDTH = 32


def with_key_facts(long: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of ``facts``, one row per combination of a few ``keys``, without a shuffle by these."""
    key = F.struct(*keys).alias("_key")
    return join_few_keys(long.select("*", key), facts.select(key, *[c for c in facts.columns if c not in keys]), "_key", "inner").drop("_key")


def long_values(df: DataFrame, values: Mapping[str, Column], keys: Sequence[str] = (),
                name: str = "variable", value: str = "x") -> DataFrame:
    """Unpivot numeric expressions into (keys..., name, value) rows, NULLs dropped."""
    cells = F.array(*[F.struct(F.lit(k).alias(name), v.cast("double").alias(value)) for k, v in values.items()])
    return (
        df.select(*keys, F.explode(cells).alias("_v"))
        .select(*keys, f"_v.{name}", f"_v.{value}")
        .where(F.col(value).isNotNull())
    )


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``x`` among ``bins`` equal bins over [lo, hi]; ``hi`` goes to the last bin.

    NULL stays NULL (``least`` alone would skip a NULL and return the last bin).
    """
    width = (hi - lo) / F.lit(bins)
    return F.when(x.isNotNull(), F.least(F.floor((x - lo) / width) + 1, F.lit(bins))).cast("int")


def histogram(long: DataFrame, keys: Sequence[str], bins: int, value: str = "x") -> DataFrame:
    """Equal-width histogram per key over the key's own range (widened by 0.5 when constant)."""
    ranges = long.groupBy(*keys).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    ranges = ranges.select(
        *keys,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    )
    joined = with_key_facts(long, ranges, keys)
    binned = joined.withColumn("bin", equal_width_bin(F.col(value), F.col("lo"), F.col("hi"), bins))
    return binned.groupBy(*keys, "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))


def _on_grid(per_value: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Counted values (_c) with their key's facts; where a key has many, counts are shared between neighbours on its grid."""
    width = F.col("_h") / CELLS_PER_BANDWIDTH
    below = F.floor(F.col(value) / width)
    above = F.col(value) / width - below
    node = lambda at, share: F.struct((at * width).alias(value), (F.col("_c") * share).alias("_c"))
    own = F.array(F.struct(F.col(value).cast("double").alias(value), F.col("_c").cast("double").alias("_c")))
    shared = F.when(F.col("_different") > OWN_KERNELS, F.array(node(below, 1 - above), node(below + 1, above))).otherwise(own)
    facts = [c for c in per_value.columns if c not in (*keys, value, "_c")]
    return per_value.select(*keys, *facts, F.inline(shared)).groupBy(*keys, *facts, value).agg(F.sum("_c").alias("_c"))


def gaussian_kde(
    long: DataFrame,
    keys: Sequence[str],
    points: int,
    cut: float,
    value: str = "x",
    scale_by_share: bool = True,
) -> DataFrame:
    """Gaussian kernel density per key on an even grid from min - cut*h to max + cut*h.

    Bandwidth h = s * n^(-1/5) (Scott's rule, s the sample deviation). With
    ``scale_by_share`` each key's density is multiplied by its share n/N of all
    values, so the densities of all keys together integrate to 1. Keys with
    fewer than two values or a zero deviation have no density. Values of keys with more
    than ``OWN_KERNELS`` different ones are put on a grid first, so the cost follows the
    grid and not the rows; see ``CELLS_PER_BANDWIDTH`` for the error.
    """
    counts = long.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    stats = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.approx_count_distinct(value).alias("_different"),
        F.stddev_samp(value).alias("_s"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
    )
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)).where(F.col("_h") > 0)
    stats = stats.withColumns(
        {
            "_start": F.col("_lo") - cut * F.col("_h"),
            "_step": ((F.col("_hi") + cut * F.col("_h")) - (F.col("_lo") - cut * F.col("_h"))) / (points - 1),
        }
    )
    total = long.agg(F.count(F.lit(1)).alias("_all_values"))
    stats = attach_scalars(stats, total)
    per_value = _on_grid(with_key_facts(counts, stats, keys), keys, value)
    grid = per_value.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    grid = grid.withColumn("grid_x", F.col("_start") + (F.col("point") - 1) * F.col("_step"))
    z = (F.col("grid_x") - F.col(value)) / F.col("_h")
    norm = F.col("_all_values") if scale_by_share else F.col("_n")
    contrib = F.col("_c") * F.exp(-0.5 * z * z) / (norm * F.col("_h") * math.sqrt(2 * math.pi))
    return grid.groupBy(*keys, "point").agg(F.first("grid_x").alias("x"), F.sum(contrib).alias("density"))


def box_stats(long: DataFrame, keys: Sequence[str], whis: float = 1.5, value: str = "x") -> DataFrame:
    """Interpolated quartiles, whiskers (furthest values within ``whis`` IQR) and outlier count per key."""
    quart = cut_lineage(exact_quantiles(long, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}, value))
    fences = quart.withColumns(
        {
            "_lo_fence": F.col("q1") - whis * (F.col("q3") - F.col("q1")),
            "_hi_fence": F.col("q3") + whis * (F.col("q3") - F.col("q1")),
        }
    )
    joined = with_key_facts(long, fences.select(*keys, "_lo_fence", "_hi_fence"), keys)
    x = F.col(value)
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(x >= F.col("_lo_fence"), x)).alias("low_whisker"),
        F.max(F.when(x <= F.col("_hi_fence"), x)).alias("high_whisker"),
        F.count_if((x < F.col("_lo_fence")) | (x > F.col("_hi_fence"))).alias("outliers"),
    )
    return with_key_facts(whiskers, quart, keys)


def sample_per_key(df: DataFrame, key: Column, order_key: Column, m: int, seed: int = 17) -> DataFrame:
    """Keep up to ``m`` rows per key, chosen by a seeded hash of ``order_key`` (repeatable).

    The ``row_number() <= m`` filter is planned with a group limit before the
    shuffle, so each map task forwards at most ``m`` rows per key and a large
    key never arrives whole at one task.
    """
    from pyspark.sql import Window

    h = F.xxhash64(order_key, F.lit(seed))
    ranked = df.withColumn("_key", key).withColumn("_h", h)
    rn = F.row_number().over(Window.partitionBy("_key").orderBy("_h", order_key))
    return ranked.withColumn("_rn", rn).where(F.col("_rn") <= m).drop("_rn", "_h")


def approx_quantiles(long: DataFrame, keys: Sequence[str], probs: Sequence[float], accuracy: int = 10000,
                     value: str = "x") -> DataFrame:
    """Approximate quantiles (observed values, rank error about 1/accuracy) and exact counts per key."""
    agg = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("_qs"),
    )
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return agg.select(*keys, "n", F.posexplode("_qs").alias("_i", "value")).select(
        *keys, F.element_at(qs, F.col("_i") + 1).alias("q"), "n", "value"
    )
