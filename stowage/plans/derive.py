"""Passenger-specific column derivations shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import group_position, group_text, part, row_total
from stowage.operators.groups import gathered, with_group_stats
from stowage.sources.manifest import SPEND, labelled_manifest

GROUP = "group"


def deck() -> Column:
    """First '/'-part of the cabin code."""
    return part("Cabin", "/", 0)


def cabin_number() -> Column:
    """Second '/'-part of the cabin code."""
    return part("Cabin", "/", 1)


def side() -> Column:
    """Third '/'-part of the cabin code."""
    return part("Cabin", "/", 2)


def group() -> Column:
    """Text of the passenger key before '_'."""
    return group_text("PassengerId")


def position() -> Column:
    """Position in the group, every '0' removed before the cast."""
    return group_position("PassengerId")


def total_spend() -> Column:
    """Sum of the five amenity bills, NULL counted as 0."""
    return row_total(SPEND)


def labelled_by_group(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Some columns of the labelled manifest, one row per passenger, gathered by travel group in the same shuffle."""
    rows = labelled_manifest(spark, data_dir, columns, distinct=False).withColumn(GROUP, group())
    return gathered(rows, GROUP, "PassengerId").distinct()


def with_group_size_by_position(df: DataFrame, group_col: str = GROUP, out: str = "GroupSize") -> DataFrame:
    """Add the group's highest position as its size (the manifest's own size rule)."""
    base = df.withColumn("_pos", position())
    return with_group_stats(base, group_col, {out: F.max("_pos")}).drop("_pos")
