"""Group cohesion jobs: how travel companions resemble each other.

Group-level facts come from keyed aggregations over the (group, ...) key,
never from windows partitioned by group, so a very large group is folded
map-side before it reaches a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.functions import family_name
from stowage.operators.groups import SPREAD, fill_from_group_mode, group_stats, join_per_key, members_of_groups
from stowage.operators.profile import long_cells
from stowage.operators.quantiles import exact_quantiles
from stowage.operators.scalars import attach_scalars
from stowage.plans.derive import GROUP, deck, group, labelled_by_group, total_spend
from stowage.sources.manifest import SPEND, labelled_manifest


def deck_transport_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share transported per deck once unknown decks are filled from travel companions.

    A missing deck takes the most common known deck of its group (ties to the
    deck of the tied member with the smallest key); a lone traveller or a group
    with no known deck gets deck F.
    """
    rows = labelled_manifest(spark, data_dir, ["Cabin", "Transported"]).select(
        "PassengerId", group().alias(GROUP), deck().alias("deck"), "Transported"
    )
    filled = fill_from_group_mode(rows, GROUP, {"deck": "F"}, tie_col="PassengerId")
    return filled.groupBy("deck").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col("Transported")).alias("transported"),
        (F.count_if(F.col("Transported")) / F.count(F.lit(1))).alias("share"),
    )


def group_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of groups of each size (distinct passengers) and the share of passengers in them."""
    rows = labelled_manifest(spark, data_dir, []).select(group().alias(GROUP))
    sizes = group_stats(rows, GROUP, {"size": F.count(F.lit(1))})
    dist = sizes.groupBy("size").agg(F.count(F.lit(1)).alias("groups"))
    dist = dist.withColumn("passengers", F.col("groups") * F.col("size"))
    total = rows.agg(F.count(F.lit(1)).alias("_all"))
    return attach_scalars(dist, total).select(
        "size", "groups", "passengers", (F.col("passengers") / F.col("_all")).alias("share_passengers")
    )


def group_outcome_unanimity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of multi-member groups whose members all share one outcome."""
    rows = labelled_manifest(spark, data_dir, ["Transported"]).select(group().alias(GROUP), "Transported")
    per_group = group_stats(
        rows,
        GROUP,
        {
            "_n": F.count(F.lit(1)),
            "_same": F.min("Transported") == F.max("Transported"),
        },
    ).where(F.col("_n") >= 2)
    return per_group.agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("_same")).alias("unanimous"),
    ).select(
        "groups",
        "unanimous",
        F.try_divide(F.col("unanimous"), F.col("groups")).cast("double").alias("share"),
    )


def group_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the number of distinct values (NULL counting as one) per multi-member group."""
    p = labelled_by_group(spark, data_dir, ["HomePlanet", "Destination", "Cabin", "Name"])
    attributes = {
        "HomePlanet": F.col("HomePlanet"),
        "Destination": F.col("Destination"),
        "Cabin": F.col("Cabin"),
        "deck": deck(),
        "family": family_name("Name"),
    }

    def distinct_values(rows: DataFrame, keys: list[str]) -> DataFrame:
        cells = long_cells(rows, attributes, keep=keys).withColumnRenamed("column", "attribute")
        values = cells.groupBy(*keys, "attribute", "value").agg(F.count(F.lit(1)).alias("_n"))
        per_group = values.groupBy(*keys, "attribute").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("distinct"))
        return per_group.where(F.col("_n") >= 2).select("attribute", "distinct")

    # Small groups lie whole in one task; only values of the large ones meet in a shuffle.
    small = F.col(SPREAD) == 0
    per_group = distinct_values(p.where(small), [GROUP, SPREAD]).unionByName(distinct_values(p.where(~small), [GROUP]))
    dist = per_group.groupBy("attribute", "distinct").agg(F.count(F.lit(1)).alias("groups"))
    # The distribution table is tiny (attributes x distinct counts), so a window over it is cheap.
    all_groups = F.sum("groups").over(Window.partitionBy("attribute"))
    return dist.select(
        "attribute",
        F.col("distinct").cast("bigint").alias("distinct"),
        "groups",
        (F.col("groups") / all_groups).alias("share"),
    )


def vip_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among multi-member groups with a VIP, how many VIPs they hold."""
    rows = labelled_manifest(spark, data_dir, ["VIP"]).select(group().alias(GROUP), "VIP")
    groups = group_stats(
        rows, GROUP, {"_n": F.count(F.lit(1)), "vips": F.count_if(F.col("VIP"))}
    ).where((F.col("_n") >= 2) & (F.col("vips") >= 1))
    dist = groups.groupBy("vips").agg(F.count(F.lit(1)).alias("groups"))
    total = groups.agg(F.count(F.lit(1)).alias("_kept"))
    return attach_scalars(dist, total).select(
        F.col("vips").cast("bigint").alias("vips"), "groups", (F.col("groups") / F.col("_kept")).alias("share")
    )


def vip_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers of multi-member groups that hold at least one VIP."""
    rows = labelled_manifest(spark, data_dir, ["VIP"]).select("PassengerId", group().alias(GROUP), "VIP")
    qualifying = group_stats(
        rows, GROUP, {"_n": F.count(F.lit(1)), "_vips": F.count_if(F.col("VIP"))}
    ).where((F.col("_n") >= 2) & (F.col("_vips") >= 1))
    return members_of_groups(rows, GROUP, qualifying).select("PassengerId", GROUP, "VIP")


def _spender_groups(p: DataFrame) -> DataFrame:
    rows = p.select(group().alias(GROUP), (total_spend() > 0).alias("spender"))
    return group_stats(
        rows, GROUP, {"_n": F.count(F.lit(1)), "_spenders": F.count_if(F.col("spender"))}
    ).where(F.col("_n") >= 2)


def group_spender_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of multi-member groups with any non-spender, with at least half spenders, with one spender."""
    groups = _spender_groups(labelled_manifest(spark, data_dir, SPEND))
    counts = groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("_spenders") < F.col("_n")).alias("any_non_spender"),
        F.count_if(F.col("_spenders") * 2 >= F.col("_n")).alias("half_spenders"),
        F.count_if(F.col("_spenders") == 1).alias("one_spender"),
    )
    return counts.select(
        "groups",
        "any_non_spender",
        "half_spenders",
        "one_spender",
        *[
            F.try_divide(F.col(c), F.col("groups")).cast("double").alias(f"share_{c}")
            for c in ("any_non_spender", "half_spenders", "one_spender")
        ],
    )


def single_spender_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers of multi-member groups in which exactly one member spends."""
    p = labelled_manifest(spark, data_dir, SPEND)
    rows = p.select("PassengerId", group().alias(GROUP), (total_spend() > 0).alias("spender"))
    qualifying = _spender_groups(p).where(F.col("_spenders") == 1)
    kept = members_of_groups(rows, GROUP, qualifying)
    shares = kept.agg(F.count(F.lit(1)).alias("_kept")).join(
        F.broadcast(p.agg(F.count(F.lit(1)).alias("_all"))), how="inner"
    ).select((F.col("_kept") / F.col("_all")).alias("share_of_all"))
    return attach_scalars(kept, shares).select("PassengerId", "group", "spender", "share_of_all")


def group_mean_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's group size, group mean age and group median total spend."""
    rows = labelled_manifest(spark, data_dir, ["Age", *SPEND]).select(
        "PassengerId", group().alias(GROUP), "Age", total_spend().alias("_total")
    )
    stats = group_stats(
        rows,
        GROUP,
        {
            "group_size": F.count(F.lit(1)),
            "group_mean_age": F.avg("Age"),
        },
    )
    medians = exact_quantiles(rows, [GROUP], {"group_median_spend": 0.5}, "_total").drop("n")
    stats = stats.join(medians, GROUP, "left")
    return join_per_key(rows, stats, GROUP).select(
        "PassengerId", "group_size", "group_mean_age", "group_median_spend"
    )
