"""Single fill-rule jobs: each applies one rule of the cleaning cascade to the raw manifest.

They let a data team audit one rule at a time. Each job reads the manifest
(one row per passenger, NaN as NULL) and returns the key with the columns the
rule touches; known values never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import round_even
from stowage.operators.groups import SPREAD, fill_from_group_mode, with_gathered_facts, with_group_stats
from stowage.operators.impute import (
    fill_constants,
    fill_from_expression,
    fill_from_key_stat,
    fill_from_table_stat,
    fill_where,
)
from stowage.plans.cleaning import MODE_DEFAULTS
from stowage.plans.derive import GROUP, cabin_number, deck, group, labelled_by_group, position, side, total_spend
from stowage.session import cut_lineage
from stowage.sources.manifest import SPEND, labelled_manifest
from stowage.sources.sinks import stored


def _spends(df: DataFrame) -> DataFrame:
    return df.select("PassengerId", *SPEND)


def fill_constants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing VIP and sleep flags become false, missing names the text 'Missing'."""
    p = labelled_manifest(spark, data_dir, ["VIP", "CryoSleep", "Name"])
    filled = fill_constants(p, {"VIP": False, "CryoSleep": False, "Name": "Missing"})
    return filled.select("PassengerId", "VIP", "CryoSleep", "Name")


def fill_zero_when_asleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleepers bill nothing: their missing bills become 0."""
    p = labelled_manifest(spark, data_dir, ["CryoSleep", *SPEND])
    return _spends(fill_where(p, SPEND, F.col("CryoSleep"), 0.0))


def fill_sleep_from_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """A passenger who spent was awake: a missing sleep flag becomes false when the total is positive."""
    p = labelled_manifest(spark, data_dir, ["CryoSleep", *SPEND])
    return fill_where(p, ["CryoSleep"], total_spend() > 0, False).select("PassengerId", "CryoSleep")


def fill_child_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children bill nothing: missing bills of awake passengers aged 12 or less become 0."""
    p = labelled_manifest(spark, data_dir, ["CryoSleep", "Age", *SPEND])
    return _spends(fill_where(p, SPEND, ~F.col("CryoSleep") & (F.col("Age") <= 12), 0.0))


def fill_planet_from_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deck G holds non-VIP Earth passengers, decks A to C Europa passengers: fill those gaps."""
    p = labelled_manifest(spark, data_dir, ["HomePlanet", "VIP", "Cabin"]).withColumn("_deck", deck())
    out = fill_where(p, ["HomePlanet"], F.col("_deck") == "G", "Earth")
    out = fill_where(out, ["HomePlanet"], F.col("_deck").isin("A", "B", "C"), "Europa")
    out = fill_where(out, ["VIP"], F.col("_deck") == "G", False)
    return out.select("PassengerId", "HomePlanet", "VIP")


def fill_sleep_from_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing sleep flag becomes 'older than 12' (still missing when age is missing)."""
    p = labelled_manifest(spark, data_dir, ["CryoSleep", "Age"])
    return fill_from_expression(p, "CryoSleep", F.col("Age") > 12).select("PassengerId", "CryoSleep")


def fill_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing destination, planet and cabin parts take the travel group's most common value."""
    p = labelled_by_group(spark, data_dir, ["Destination", "HomePlanet", "Cabin"]).select(
        "PassengerId",
        GROUP,
        SPREAD,
        "Destination",
        "HomePlanet",
        deck().alias("Deck"),
        cabin_number().alias("CabinNum"),
        side().alias("Side"),
    )
    filled = fill_from_group_mode(p, GROUP, MODE_DEFAULTS, tie_col="PassengerId")
    return filled.select("PassengerId", "Destination", "HomePlanet", "Deck", "CabinNum", "Side")


def fill_zero_when_rest_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """An awake passenger whose every known bill is zero gets zero for the missing bills."""
    p = labelled_manifest(spark, data_dir, ["CryoSleep", *SPEND])
    all_zero = F.lit(True)
    for c in SPEND:
        all_zero = all_zero & F.coalesce(F.col(c) == 0, F.lit(True))
    return _spends(fill_where(p, SPEND, ~F.col("CryoSleep") & all_zero, 0.0))


def _with_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_manifest(spark, data_dir, ["Cabin", *SPEND]).select("PassengerId", deck().alias("_deck"), *SPEND)


def fill_deck_median_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each missing bill takes the median of that bill on the passenger's deck."""
    return _spends(fill_from_key_stat(_with_deck(spark, data_dir), "_deck", SPEND, "median", few_keys=True))


def fill_deck_mean_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each missing bill takes the mean of that bill on the passenger's deck."""
    return _spends(fill_from_key_stat(_with_deck(spark, data_dir), "_deck", SPEND, "mean", few_keys=True))


def _group_then_deck(spark: SparkSession, data_dir: str, stat: str) -> DataFrame:
    rows = labelled_by_group(spark, data_dir, ["Cabin", *SPEND]).select(
        "PassengerId", GROUP, SPREAD, position().alias("_pos"), deck().alias("_deck"), *SPEND
    )
    of_group = F.avg if stat == "mean" else F.median
    filled = with_gathered_facts(rows, GROUP, {"_size": F.max("_pos")} | {f"_stat_{c}": of_group(c) for c in SPEND})
    for c in SPEND:
        filled = fill_where(filled, [c], F.col("_size") > 1, F.col(f"_stat_{c}"))
    # The deck medians and the rows that take them both read this table.
    filled = stored(filled.select("PassengerId", "_size", "_deck", *SPEND))
    return _spends(fill_from_key_stat(filled, "_deck", SPEND, "median", rows=F.col("_size") == 1, few_keys=True))


def fill_group_mean_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing bills take the travel group's mean; lone travellers' take the deck median afterwards."""
    return _group_then_deck(spark, data_dir, "mean")


def fill_group_median_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing bills take the travel group's median; lone travellers' take the deck median afterwards."""
    return _group_then_deck(spark, data_dir, "median")


def fill_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages take the table's mean age rounded half to even."""
    p = labelled_manifest(spark, data_dir, ["Age"]).select("PassengerId", "Age")
    return fill_from_table_stat(p, ["Age"], "mean", rounding=0).select("PassengerId", "Age")


def fill_cohort_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages take the group's rounded mean, or for lone travellers the lone travellers' mean."""
    rows = labelled_manifest(spark, data_dir, ["Age"]).select(
        "PassengerId", group().alias(GROUP), position().alias("_pos"), "Age"
    )
    filled = with_group_stats(rows, GROUP, {"_size": F.max("_pos"), "_group_age": F.avg("Age")})
    filled = fill_where(filled, ["Age"], F.col("_size") > 1, round_even(F.col("_group_age"), 0))
    # The lone travellers' mean and the rows that take it both read this table.
    filled = cut_lineage(filled.select("PassengerId", "_size", "Age"))
    lone = F.col("_size") == 1
    return fill_from_table_stat(filled, ["Age"], "mean", rows=lone, over=lone, rounding=0).select("PassengerId", "Age")
