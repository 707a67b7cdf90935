"""Distribution jobs: the numbers behind the manifest's histograms, densities, box, violin and pair plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import band
from stowage.operators.distributions import (
    approx_quantiles,
    box_stats as box_table,
    equal_width_bin,
    gaussian_kde,
    histogram,
    long_values,
    sample_per_key,
)
from stowage.operators.scalars import attach_scalars
from stowage.plans.derive import deck, total_spend
from stowage.plans.features import AGE_EDGES, AGE_LABELS
from stowage.sources.manifest import NUMERIC, SPEND, labelled_manifest

HIST_BINS = 70
PAIR_BINS = 20
QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def spend_histogram(spark: SparkSession, data_dir: str, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histograms of age and each bill, per outcome, over each segment's own range."""
    p = labelled_manifest(spark, data_dir, [*NUMERIC, "Transported"])
    long = long_values(p.withColumnRenamed("Transported", "segment"), {c: F.col(c) for c in NUMERIC}, keys=["segment"])
    hist = histogram(long, ["variable", "segment"], bins)
    return hist.select("variable", "segment", "bin", "lo", "hi", "n")


def age_density_by_class(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian density of age per outcome, scaled by class share, on a 200-point grid reaching 3h."""
    p = labelled_manifest(spark, data_dir, ["Transported", "Age"]).select(F.col("Transported").alias("class"), F.col("Age").alias("x"))
    long = p.where(F.col("x").isNotNull())
    dens = gaussian_kde(long, ["class"], points=points, cut=3.0)
    return dens.select("class", F.col("point").cast("int").alias("point"), "x", "density")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of age per home planet and outcome."""
    p = labelled_manifest(spark, data_dir, ["HomePlanet", "Transported", "Age"]).select("HomePlanet", "Transported", F.col("Age").alias("x"))
    long = p.where(F.col("x").isNotNull() & F.col("HomePlanet").isNotNull())
    return box_table(long, ["HomePlanet", "Transported"]).select(
        "HomePlanet", "Transported", "n", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers"
    )


def violin_profile(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Density and quartiles of ln(1 + total spend) per age band and outcome (a split violin's numbers).

    Each (band, outcome) density integrates to 1 over a 100-point grid reaching
    two bandwidths past the data; quartiles and the row count ride along.
    """
    p = labelled_manifest(spark, data_dir, ["Age", "Transported", *SPEND])
    _, label = band("Age", AGE_EDGES, AGE_LABELS)
    long = p.select(
        label.alias("age_band"), "Transported", F.log1p(total_spend()).alias("x")
    ).where(F.col("age_band").isNotNull())
    keys = ["age_band", "Transported"]
    dens = gaussian_kde(long, keys, points=points, cut=2.0, scale_by_share=False)
    quart = box_table(long, keys).select(*keys, "n", "q1", "median", "q3")
    return dens.join(quart, keys).select(*keys, F.col("point").cast("int").alias("point"), "x", "density",
                                        "n", "q1", "median", "q3")


def pair_density(spark: SparkSession, data_dir: str, log: bool = False, bins: int = PAIR_BINS) -> DataFrame:
    """2-D binned counts of every pair of numeric columns per outcome, raw or ln(1+x)-scaled."""
    p = labelled_manifest(spark, data_dir, [*NUMERIC, "Transported"])
    values = {c: (F.log1p(c) if log and c in SPEND else F.col(c)) for c in NUMERIC}
    scaled = p.select("Transported", *[v.alias(c) for c, v in values.items()])
    ranges = scaled.agg(*[F.min(c).alias(f"_lo_{c}") for c in NUMERIC], *[F.max(c).alias(f"_hi_{c}") for c in NUMERIC])
    with_range = attach_scalars(scaled, ranges)
    binned = with_range.select(
        "Transported",
        *[
            F.when(F.col(f"_lo_{c}") == F.col(f"_hi_{c}"), F.when(F.col(c).isNotNull(), F.lit(1)))
            .otherwise(equal_width_bin(F.col(c), F.col(f"_lo_{c}"), F.col(f"_hi_{c}"), bins))
            .alias(c)
            for c in NUMERIC
        ],
    )
    pairs = [(a, b) for i, a in enumerate(NUMERIC) for b in NUMERIC[i + 1:]]
    cells = F.array(
        *[F.struct(F.lit(a).alias("x_var"), F.lit(b).alias("y_var"), F.col(a).alias("x_bin"), F.col(b).alias("y_bin"))
          for a, b in pairs]
    )
    long = binned.select("Transported", F.explode(cells).alias("_c")).select("Transported", "_c.*")
    return (
        long.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy("x_var", "y_var", "Transported", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("x_var", "y_var", "Transported", F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), "n")
    )


def point_sample(spark: SparkSession, data_dir: str, m: int = 500) -> DataFrame:
    """A repeatable sample of up to ``m`` passengers per deck (unknown deck is its own deck)."""
    p = labelled_manifest(spark, data_dir, ["Cabin", "Age", *SPEND])
    sample = sample_per_key(p, deck(), F.col("PassengerId"), m)
    return sample.select("PassengerId", F.col("_key").alias("deck"), "Age", total_spend().alias("total_spend"))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10/25/50/75/90th percentiles of each bill per deck, with exact counts."""
    p = labelled_manifest(spark, data_dir, ["Cabin", *SPEND]).select(deck().alias("deck"), *SPEND)
    long = long_values(p.where(F.col("deck").isNotNull()), {c: F.col(c) for c in SPEND}, keys=["deck"], name="column")
    return approx_quantiles(long, ["deck", "column"], QUANTILES).select("deck", "column", "q", "n", "value")
