"""Travel-group operators: per-group statistics put back on member rows.

A travel group is a high-cardinality key, and one group may hold a large share
of all rows, so no operator here places a hot group in a single task. Two ways lead
there. ``gathered`` moves each row once, to the task of its group, but spreads the rows
of large groups; facts of small groups are then windows inside a task. Where only
a few columns are needed, each statistic is a keyed
aggregation (partial aggregation combines map-side, so a hot group arrives at
the reducer already folded) joined back on the group key. The join is one
shuffle of member rows by group; adaptive execution turns it into a broadcast
when the statistics table is small at run time and splits a skewed partition
otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.session import cut_lineage

#: Rows up to which a table of facts per key is sent to every task.
FEW_KEYS = 10_000
#: A group is large if it holds more rows than this, and more than this share of all rows.
LARGE_GROUP = 10_000
LARGE_SHARE = 0.001
#: Rows of a gathered table that one task is meant to hold.
ROWS_PER_TASK = 50_000
#: Column of gathered tables: 0 for rows of small groups, which lie in one task; other rows are spread by it.
SPREAD = "__spread"


def group_stats(df: DataFrame, group_col: str, aggs: Mapping[str, Column]) -> DataFrame:
    """One row per group with the named aggregates; NULL groups are left out."""
    return (
        df.where(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )


def join_per_key(rows: DataFrame, facts: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``facts``, one row per key, to ``rows``, where one key may hold a large share of the rows.

    ``facts`` mostly comes from an aggregation by ``key``. Joining on a hash of the
    key as well makes both sides shuffle for the join itself, and only then can
    adaptive execution split the partition of a hot key.
    """
    part = "__part_of_key"
    left, right = (df.withColumn(part, F.xxhash64(key)) for df in (rows, facts))
    return left.join(right, [part, key], how).drop(part)


def join_few_keys(rows: DataFrame, facts: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``facts``, one row per key, where keys should be few, such as decks.

    The facts are computed first. If there are at most ``FEW_KEYS`` they are broadcast and
    the rows stay where they are; otherwise the join is that of ``join_per_key``.
    """
    facts = cut_lineage(facts)
    if facts.count() > FEW_KEYS:
        return join_per_key(rows, facts, key, how)
    return rows.join(F.broadcast(facts), key, how)


def with_group_stats(df: DataFrame, group_col: str, aggs: Mapping[str, Column]) -> DataFrame:
    """Add per-group aggregates to every member row (NULL for a NULL group)."""
    return join_per_key(df, group_stats(df, group_col, aggs), group_col)


def group_modes(
    df: DataFrame,
    group_col: str,
    value_cols: Sequence[str],
    tie_col: str,
) -> DataFrame:
    """Most frequent non-NULL value of each column per group, and the group's row count.

    Returns one row per non-NULL group with ``_rows`` (rows in the group) and a
    column ``mode_<c>`` per value column (NULL when the group has no known
    value). A tie goes to the value held by the tied member with the smallest
    ``tie_col``, so the result does not depend on partitioning or row order.

    The cells are unpivoted to (group, column, value) and counted with a
    partial aggregation (NULL cells included, which gives the row count); a
    second aggregation per group picks each column's winner. A hot group
    reaches the second step as one row per distinct (column, value).
    """
    long = df.where(F.col(group_col).isNotNull()).select(
        F.col(group_col),
        F.col(tie_col).alias("_tie"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("_column"), F.col(c).cast("string").alias("_value"))
                    for c in value_cols
                ]
            )
        ).alias("_cell"),
    ).select(group_col, "_tie", "_cell._column", "_cell._value")
    counts = long.groupBy(group_col, "_column", "_value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_tie").alias("_first")
    )
    # Known values first, then the highest count, then the smallest key holding the value.
    # A NULL ordering (another column's cell) is skipped by min_by.
    def rank(c: str) -> Column:
        return F.when(
            F.col("_column") == c,
            F.struct(F.col("_value").isNull().alias("unknown"), (-F.col("_n")).alias("neg_n"), F.col("_first")),
        )

    first = value_cols[0]
    return counts.groupBy(group_col).agg(
        F.sum(F.when(F.col("_column") == first, F.col("_n"))).alias("_rows"),
        *[F.min_by("_value", rank(c)).alias(f"mode_{c}") for c in value_cols],
    )


def large_groups(df: DataFrame, group_col: str) -> tuple[list, int]:
    """Keys of the large groups, of which there are at most ``1 / LARGE_SHARE``, and the number of all rows."""
    hashed = df.where(F.col(group_col).isNotNull()).select(F.xxhash64(group_col).alias("hash"))
    often = F.xxhash64(group_col).isin(hashed.stat.freqItems(["hash"], LARGE_SHARE).first()[0] or [])
    sizes = df.groupBy(F.when(often, F.col(group_col)).alias("key")).agg(F.count(F.lit(1)).alias("n")).collect()
    rows = sum(r["n"] for r in sizes)
    least = max(LARGE_GROUP, LARGE_SHARE * rows)
    return [r["key"] for r in sizes if r["key"] is not None and r["n"] > least], rows


def gathered(df: DataFrame, group_col: str, row_key: str) -> DataFrame:
    """Bring the rows of each small group into one task, and spread the rows of large groups and of none by ``row_key``.

    Adds ``SPREAD``. As long as it and the group column are kept, ``distinct`` and the
    ``with_..._facts`` and ``with_..._modes`` functions below need no further shuffle of the rows.
    """
    large, rows = large_groups(df, group_col)
    apart = F.col(group_col).isNull() | F.col(group_col).isin(large)
    spread = F.when(apart, F.pmod(F.xxhash64(row_key), F.lit(1 << 20)) + 1).otherwise(F.lit(0))
    # Windows sort a task's rows several times, so its memory is kept from growing with the table.
    return df.withColumn(SPREAD, spread).repartition(1 + rows // ROWS_PER_TASK, group_col, SPREAD)


def _with_large(df: DataFrame, facts: DataFrame, group_col: str, names: Sequence[str]) -> DataFrame:
    """Give the rows of large groups their ``facts``, a small table; the others keep what they have."""
    large = facts.select(group_col, *[F.col(c).alias(f"__large_{c}") for c in names])
    both = {c: F.when(F.col(SPREAD) == 0, F.col(c)).otherwise(F.col(f"__large_{c}")) for c in names}
    return df.join(F.broadcast(large), group_col, "left").withColumns(both).drop(*[f"__large_{c}" for c in names])


def with_gathered_facts(df: DataFrame, group_col: str, aggs: Mapping[str, Column]) -> DataFrame:
    """Add per-group aggregates to every row of a gathered table (NULL for a NULL group)."""
    whole = Window.partitionBy(group_col, SPREAD)
    near = df.withColumns({name: expr.over(whole) for name, expr in aggs.items()})
    return _with_large(near, group_stats(df.where(F.col(SPREAD) != 0), group_col, aggs), group_col, list(aggs))


def with_gathered_modes(df: DataFrame, group_col: str, value_cols: Sequence[str], tie_col: str) -> DataFrame:
    """Add the columns of ``group_modes`` to every row of a gathered table."""
    whole = Window.partitionBy(group_col, SPREAD)
    near = df
    for c in value_cols:
        same = Window.partitionBy(group_col, SPREAD, c)
        near = near.withColumn(f"__rank_{c}", F.struct(
            F.col(c).isNull().alias("unknown"), (-F.count(F.lit(1)).over(same)).alias("neg_n"), F.min(tie_col).over(same).alias("first")))
    modes = {f"mode_{c}": F.min_by(F.col(c).cast("string"), f"__rank_{c}").over(whole) for c in value_cols}
    near = near.withColumns({"_rows": F.count(F.lit(1)).over(whole)} | modes).drop(*[f"__rank_{c}" for c in value_cols])
    return _with_large(near, group_modes(df.where(F.col(SPREAD) != 0), group_col, value_cols, tie_col), group_col, ["_rows", *modes])


def fill_from_group_mode(
    df: DataFrame,
    group_col: str,
    defaults: Mapping[str, object],
    tie_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Fill NULLs of each column with its group's most frequent known value.

    A group of one row (or of ``size_col`` 1, when given) or a group with no
    known value takes the column's default. Each column is filled on its own;
    known values never change. Columns keep their type.
    """
    cols = list(defaults)
    types = {f.name: f.dataType for f in df.schema.fields}
    if SPREAD in df.columns:
        joined = with_gathered_modes(df, group_col, cols, tie_col)
    else:
        joined = join_per_key(df, group_modes(df, group_col, cols, tie_col), group_col)
    size = F.col("_rows") if size_col is None else F.col(size_col)
    filled = {
        c: F.coalesce(
            F.col(c),
            F.when(size > 1, F.col(f"mode_{c}").cast(types[c])),
            F.lit(default).cast(types[c]),
        )
        for c, default in defaults.items()
    }
    return joined.withColumns(filled).drop("_rows", *[f"mode_{c}" for c in cols])


def members_of_groups(df: DataFrame, group_col: str, qualifying: DataFrame) -> DataFrame:
    """Rows whose group appears in ``qualifying`` (a semi join; no row is repeated)."""
    return join_per_key(df, qualifying.select(group_col), group_col, "left_semi")
