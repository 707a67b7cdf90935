"""Imputation operators. Every operator here changes only NULL cells.

The shared primitive is *fill-where*: ``when(c IS NULL AND condition, value)``.
Statistic fills aggregate once per key and join the statistics back:

* a *stratum* (a low-cardinality key such as a deck) gives a table with one
  row per stratum; it is broadcast after a check of its size, so the rows are
  not shuffled by a key of a few values,
* a *group* (a high-cardinality key such as a travel group) gives one row per
  group, folded map-side by partial aggregation and joined on the group key,
  so a very large group never lands whole in one task.

Medians are exact and no task holds all values of a key (see ``quantiles``);
``approx=True`` switches to ``percentile_approx``, which needs one pass less.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions import round_even
from stowage.operators.distributions import long_values
from stowage.operators.groups import join_few_keys, join_per_key
from stowage.operators.quantiles import exact_quantiles
from stowage.operators.scalars import attach_scalars

STATS = ("mean", "median")


def _stat(c: str, stat: str, approx: bool = False) -> Column:
    if stat == "mean":
        return F.avg(c)
    if stat == "median":
        return F.percentile_approx(c, 0.5, 10000).cast("double") if approx else F.median(c)
    raise ValueError(f"unknown statistic {stat!r}; expected one of {STATS}")


def fill_where(df: DataFrame, targets: Sequence[str], condition: Column | None, value) -> DataFrame:
    """Set NULL cells of ``targets`` to ``value`` where ``condition`` holds (NULL condition: no fill)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    val = value if isinstance(value, Column) else F.lit(value)
    return df.withColumns(
        {c: F.when(F.col(c).isNull() & cond, val.cast(types[c])).otherwise(F.col(c)) for c in targets}
    )


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant per column (booleans included, unlike ``fillna``)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()})


def fill_from_expression(df: DataFrame, target: str, value: Column) -> DataFrame:
    """Replace NULL cells of ``target`` with a row-local expression (which may itself be NULL)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumn(target, F.coalesce(F.col(target), value.cast(types[target])))


def key_statistics(df: DataFrame, key: str, cols: Sequence[str], stat: str, approx: bool = False,
                   where: Column | None = None, prefix: str = "_stat_") -> DataFrame:
    """One row per non-NULL key with ``stat`` of each column's non-NULL values."""
    src = df if where is None else df.where(where)
    if stat == "median" and not approx:
        cells = long_values(src.where(F.col(key).isNotNull()), {c: F.col(c) for c in cols}, [key], name="_column")
        medians = exact_quantiles(cells, [key, "_column"], {"_median": 0.5})
        return medians.groupBy(key).agg(
            *[F.max(F.when(F.col("_column") == c, F.col("_median"))).alias(f"{prefix}{c}") for c in cols]
        )
    return (
        src.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[_stat(c, stat, approx).alias(f"{prefix}{c}") for c in cols])
    )


def fill_from_key_stat(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    stat: str,
    *,
    rows: Column | None = None,
    source: DataFrame | None = None,
    rounding: int | None = None,
    approx: bool = False,
    few_keys: bool = False,
) -> DataFrame:
    """Fill NULLs of ``cols`` with the key's statistic of that column.

    ``rows`` limits which rows are filled; ``source`` is the table the
    statistics are taken from (default: ``df`` itself); ``rounding`` rounds the
    statistic half to even; ``few_keys`` says that the key is a stratum. A NULL key, or a key with no known value, leaves
    the cell NULL.
    """
    stats = key_statistics(source if source is not None else df, key, cols, stat, approx)
    joined = (join_few_keys if few_keys else join_per_key)(df, stats, key)
    out = {}
    for c in cols:
        value = F.col(f"_stat_{c}")
        if rounding is not None:
            value = round_even(value, rounding)
        cond = F.col(c).isNull()
        if rows is not None:
            cond = cond & F.coalesce(rows, F.lit(False))
        out[c] = F.when(cond, value).otherwise(F.col(c))
    return joined.withColumns(out).drop(*[f"_stat_{c}" for c in cols])


def fill_from_table_stat(
    df: DataFrame,
    cols: Sequence[str],
    stat: str,
    *,
    rows: Column | None = None,
    over: Column | None = None,
    source: DataFrame | None = None,
    rounding: int | None = None,
    approx: bool = False,
) -> DataFrame:
    """Fill NULLs of ``cols`` with a whole-table statistic (optionally over the rows in ``over``).

    The statistic is a one-row global aggregate of ``source`` (default: ``df``)
    attached to every row by a broadcast, so nothing is collected to the driver
    program.
    """
    base = source if source is not None else df
    src = base if over is None else base.where(over)
    one = src.agg(*[_stat(c, stat, approx).alias(f"_stat_{c}") for c in cols])
    joined = attach_scalars(df, one)
    out = {}
    for c in cols:
        value = F.col(f"_stat_{c}")
        if rounding is not None:
            value = round_even(value, rounding)
        cond = F.col(c).isNull()
        if rows is not None:
            cond = cond & F.coalesce(rows, F.lit(False))
        out[c] = F.when(cond, value).otherwise(F.col(c))
    return joined.withColumns(out).drop(*[f"_stat_{c}" for c in cols])


def rule_coverage(df: DataFrame, rules: Mapping[str, tuple[Sequence[str], Column]]) -> DataFrame:
    """For each rule (name -> target columns, condition): each target's NULL count and fillable NULLs.

    One aggregation pass computes every count.
    """
    aggs = []
    entries = []
    for name, (targets, cond) in rules.items():
        for c in targets:
            i = len(entries)
            entries.append((name, c))
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"_m{i}"),
                F.count_if(F.col(c).isNull() & F.coalesce(cond, F.lit(False))).alias(f"_f{i}"),
            ]
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(n).alias("rule"), F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing"),
                 F.col(f"_f{i}").alias("fillable"))
        for i, (n, c) in enumerate(entries)
    ]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
