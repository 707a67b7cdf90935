"""Exact order statistics of keys of any size: medians and quantiles without one task per key.

Values are first counted per key. If there are many distinct ones, they are range-partitioned
by key and value. Each partition's row count per key then tells which partition holds a wanted rank,
and only those partitions are looked through. A key with billions of different values is
spread over as many tasks as any other data of that size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.session import cut_lineage


#: Distinct values of all keys together up to which each key's values may meet in one task.
VALUES_TOGETHER = 2_000_000


def _among(rank: Column, start: Column, end: Column) -> Column:
    return (rank >= start) & (rank < end)


def _searched(counts: DataFrame, ranks: Sequence[Column], value: str) -> DataFrame:
    """The counted values of all partitions that hold a wanted rank, with ``n`` and the rows up to each value, ``_upto``."""
    placed = cut_lineage(counts.repartitionByRange("_key", value)).withColumn("_part", F.spark_partition_id())
    whole = Window.partitionBy("_key")  # a row per partition that holds the key
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("_key", "_part").agg(F.sum("_times").alias("_held"))
        .withColumn("_before", F.coalesce(F.sum("_held").over(before), F.lit(0))).withColumn("n", F.sum("_held").over(whole))
    )
    holds = [_among(rank, F.col("_before"), F.col("_before") + F.col("_held")) for rank in ranks]
    first = F.col("_before") == 0  # kept in any case, for n
    near = placed.join(parts.where(reduce(Column.__or__, holds, first)), ["_key", "_part"])
    running = F.sum("_times").over(Window.partitionBy("_key", "_part").orderBy(value))
    return near.withColumn("_upto", F.col("_before") + running)


def order_statistics(long: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column], value: str = "x") -> DataFrame:
    """One row per key: ``n``, the number of its non-NULL values, and the value at each named rank.

    Ranks count from 0 in ascending order and are expressions of ``n``; one outside the
    key's values gives NULL. A NULL key counts as a key.
    """
    known = long.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("_key"), value)
    counts = cut_lineage(known.groupBy("_key", value).agg(F.count(F.lit(1)).alias("_times")))
    if counts.count() > VALUES_TOGETHER:
        found = _searched(counts, list(ranks.values()), value)
    else:
        whole = Window.partitionBy("_key")
        found = counts.withColumn("_upto", F.sum("_times").over(whole.orderBy(value))).withColumn("n", F.sum("_times").over(whole))
    at = {name: F.when(_among(rank, F.col("_upto") - F.col("_times"), F.col("_upto")), F.col(value)) for name, rank in ranks.items()}
    per_key = found.groupBy("_key").agg(F.max("n").alias("n"), *[F.max(v).alias(name) for name, v in at.items()])
    return per_key.select("_key.*", "n", *at)


def exact_quantiles(long: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float], value: str = "x") -> DataFrame:
    """One row per key: ``n`` and each named quantile, interpolated between the two nearest values."""
    ranks, places = {}, {}
    for name, q in quantiles.items():
        places[name] = (F.col("n") - 1) * F.lit(float(q))
        ranks |= {f"_low_{name}": F.floor(places[name]), f"_high_{name}": F.ceil(places[name])}
    found = order_statistics(long, keys, ranks, value)

    def between(name: str) -> Column:
        low, high = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        return low + (places[name] - F.floor(places[name])) * (high - low)

    return found.select(*keys, "n", *[between(name).alias(name) for name in quantiles])
