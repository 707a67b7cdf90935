"""Missing-value jobs: where and how often fields are missing, and what the fill rules would reach.

NaN counts as missing throughout, as in the manifest's own conventions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.functions import band, is_missing, row_total_strict
from stowage.operators.impute import rule_coverage as coverage_of_rules
from stowage.operators.ordering import with_global_position
from stowage.operators.profile import pearson, unpivot_row
from stowage.operators.rules import association_rules
from stowage.operators.scalars import attach_scalars
from stowage.plans.derive import deck, side
from stowage.plans.features import AGE_EDGES, AGE_LABELS
from stowage.sources.manifest import COLUMNS, NUMERIC, SPEND, labelled_manifest


def _missing_count():
    n = F.lit(0)
    for c in COLUMNS:
        n = n + is_missing(c, numeric=c in NUMERIC).cast("int")
    return n.cast("int")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_manifest(spark, data_dir, nan_as_null=False)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column with their share, ranked from the fewest."""
    p = _raw(spark, data_dir)
    one = p.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(c, numeric=c in NUMERIC)).alias(c) for c in COLUMNS],
    )
    rows = unpivot_row(one, {c: {"missing": F.col(c), "share": F.col(c) / F.col("_rows")} for c in COLUMNS})
    # Fourteen rows, one per column: the ranking needs no partitioning.
    rank = F.row_number().over(Window.orderBy(F.asc("missing"), F.asc("column")))
    return rows.select("column", "missing", "share", rank.cast("int").alias("rank"))


def row_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, passengers missing at least one field, and the percent complete."""
    p = _raw(spark, data_dir)
    one = p.agg(F.count(F.lit(1)).alias("rows"), F.count_if(_missing_count() > 0).alias("incomplete"))
    return one.select(
        "rows", "incomplete", (100.0 * (F.col("rows") - F.col("incomplete")) / F.col("rows")).alias("pct_complete")
    )


def nulls_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the number of missing fields per passenger."""
    p = _raw(spark, data_dir)
    dist = p.select(_missing_count().alias("missing")).groupBy("missing").agg(F.count(F.lit(1)).alias("n"))
    total = p.agg(F.count(F.lit(1)).alias("_all"))
    return attach_scalars(dist, total).select("missing", "n", (F.col("n") / F.col("_all")).alias("share"))


def null_pattern_map(spark: SparkSession, data_dir: str, bands: int = 100) -> DataFrame:
    """Counts of each missing-field pattern per band of the key order (``bands`` equal bands)."""
    p = _raw(spark, data_dir)
    pattern = F.concat(*[F.when(is_missing(c, numeric=c in NUMERIC), "1").otherwise("0") for c in COLUMNS])
    rows = p.select("PassengerId", pattern.alias("pattern"))
    ranked = with_global_position(rows, ["PassengerId"], out="_rank")
    total = rows.agg(F.count(F.lit(1)).alias("_all"))
    banded = attach_scalars(ranked, total).select(
        F.floor((F.col("_rank") - 1) * bands / F.col("_all")).cast("int").alias("band"), "pattern"
    )
    return banded.groupBy("band", "pattern").agg(F.count(F.lit(1)).alias("n"))


NULL_INDICATORS = ["HomePlanet", "CryoSleep", "Cabin", "Destination", "Age", "VIP", "spend", "Name"]


def null_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of missing-field indicators over incomplete passengers; constant ones left out."""
    p = labelled_manifest(spark, data_dir, [*(c for c in NULL_INDICATORS if c != "spend"), *SPEND])
    exprs = {c: F.col(c).isNull() for c in NULL_INDICATORS if c != "spend"}
    exprs["spend"] = row_total_strict(SPEND).isNull()
    ind = p.select(*[exprs[c].cast("double").alias(c) for c in NULL_INDICATORS])
    any_missing = F.greatest(*[F.col(c) for c in NULL_INDICATORS]) > 0
    kept = ind.where(any_missing)
    pairs = [(a, b) for i, a in enumerate(NULL_INDICATORS) for b in NULL_INDICATORS[:i]]
    aggs = []
    for a, b in pairs:
        parts = pearson(F.col(b), F.col(a))
        aggs += [parts["r"].alias(f"{a}__{b}__r"), parts["sxx"].alias(f"{a}__{b}__sb"),
                 parts["syy"].alias(f"{a}__{b}__sa")]
    one = kept.agg(*aggs)
    rows = unpivot_row(
        one,
        {
            f"{a}|{b}": {
                "r": F.col(f"{a}__{b}__r"),
                "_var": F.least(F.col(f"{a}__{b}__sa"), F.col(f"{a}__{b}__sb")),
            }
            for a, b in pairs
        },
        name="_pair",
    )
    return rows.where(F.col("_var") > 0).select(
        F.split("_pair", "\\|")[0].alias("a"), F.split("_pair", "\\|")[1].alias("b"), "r"
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fill rule and target column: missing cells and how many the rule would fill."""
    p = labelled_manifest(spark, data_dir, ["CryoSleep", "HomePlanet", "VIP", "Cabin", "Age", *SPEND]).withColumn("_deck", deck())
    some_spend = F.lit(False)
    for c in SPEND:
        some_spend = some_spend | F.coalesce(F.col(c) > 0, F.lit(False))
    rules = {
        "sleep_zero_spend": (SPEND, F.col("CryoSleep")),
        "spend_awake": (["CryoSleep"], some_spend),
        "deck_g_earth": (["HomePlanet"], F.col("_deck") == "G"),
        "deck_abc_europa": (["HomePlanet"], F.col("_deck").isin("A", "B", "C")),
        "deck_g_not_vip": (["VIP"], F.col("_deck") == "G"),
        "child_awake": (["CryoSleep"], F.col("Age") <= 12),
    }
    return coverage_of_rules(p, rules)


def find_fill_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover fill rules: what one or two known attributes tell about a missing one, how reliably, and for how many."""
    p = labelled_manifest(spark, data_dir, ["CryoSleep", "HomePlanet", "Destination", "VIP", "Cabin", "Age", *SPEND])
    spent = F.when(F.greatest(*SPEND) > 0, True).when(row_total_strict(SPEND).isNotNull(), False)
    attributes = {
        "AgeBand": band("Age", AGE_EDGES, AGE_LABELS)[1], "CryoSleep": F.col("CryoSleep"), "Deck": deck(),
        "Destination": F.col("Destination"), "HomePlanet": F.col("HomePlanet"), "Side": side(), "Spent": spent, "VIP": F.col("VIP"),
    }
    return association_rules(p.select(*[v.cast("string").alias(c) for c, v in attributes.items()]), list(attributes))
