"""Table-profile operators: whole-table summaries as long-form DataFrames.

Each summary is one aggregation pass. Wide summaries (one value per column)
are computed as a single global aggregate and then unpivoted, so the input is
scanned once and no row crosses the network except the partial aggregates.
Per-value summaries unpivot the cells first and count (column, value) pairs
with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_cells(df: DataFrame, cells: Mapping[str, Column], keep: Sequence[str] = (),
               name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot named expressions into (name, value) rows, as text; ``keep`` columns ride along."""
    return df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(k).alias(name), v.cast("string").alias(value)) for k, v in cells.items()])
        ).alias("_cell"),
    ).select(*keep, f"_cell.{name}", f"_cell.{value}")


def unpivot_row(one_row: DataFrame, groups: Mapping[str, Mapping[str, Column]], name: str = "column") -> DataFrame:
    """Turn a one-row aggregate into one row per entry of ``groups``.

    ``groups`` maps an output row name to its output columns (expressions over
    the one-row aggregate). All entries must give the same column names.
    """
    rows = [F.struct(F.lit(k).alias(name), *[e.alias(c) for c, e in cols.items()]) for k, cols in groups.items()]
    return one_row.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def value_counts(df: DataFrame, cells: Mapping[str, Column], name: str = "column") -> DataFrame:
    """Count of each non-NULL value per named expression: (name, value, n)."""
    return (
        long_cells(df, cells, name=name)
        .where(F.col("value").isNotNull())
        .groupBy(name, "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_per_column(counts: DataFrame, name: str = "column") -> DataFrame:
    """Most frequent value per column (ties to the smallest value), with the column's total."""
    return counts.groupBy(name).agg(
        F.sum("n").alias("total"),
        F.count(F.lit(1)).alias("distinct"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )


def share_within(df: DataFrame, part_by: str, n: str = "n") -> Column:
    """``n`` over its total within ``part_by``; for small summary tables only."""
    return F.col(n) / F.sum(n).over(Window.partitionBy(part_by))


def pearson(x: Column, y: Column) -> dict[str, Column]:
    """Pairwise-complete Pearson correlation pieces: rows with both values, r (NULL if constant), sums of squares.

    Rows where either value is NULL are skipped, and a constant side gives NULL.
    Only the pieces a caller aggregates are computed.
    """
    spread = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return {
        "n": F.regr_count(y, x),
        "sxx": F.regr_sxx(y, x),
        "syy": F.regr_syy(y, x),
        "r": F.try_divide(F.regr_sxy(y, x), spread),
    }
