"""Profile jobs: schema, descriptive statistics, frequencies, shares and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.functions import band, round_even, row_total
from stowage.operators.distributions import long_values
from stowage.operators.ordering import head_rows
from stowage.operators.profile import long_cells, pearson, share_within, top_per_column, unpivot_row, value_counts
from stowage.operators.quantiles import exact_quantiles
from stowage.operators.scalars import attach_scalars
from stowage.plans.derive import deck, side, total_spend
from stowage.plans.features import AGE_EDGES, AGE_LABELS
from stowage.sources.manifest import (
    LABELLED_SCHEMA,
    NUMERIC,
    SPEND,
    TRAIN,
    labelled_manifest,
    read_table,
    unlabelled_manifest,
)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: Spark type, non-NULL count (NaN is a value here) and the table's row count."""
    raw = read_table(spark, data_dir, TRAIN, LABELLED_SCHEMA)
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in raw.columns])
    return unpivot_row(
        counts,
        {
            c: {"type": F.lit(types[c]), "non_null": F.col(c), "rows": F.col("_rows")}
            for c in raw.columns
        },
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column."""
    p = labelled_manifest(spark, data_dir, NUMERIC)
    aggs = []
    for c in NUMERIC:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__sd"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    one = p.agg(*aggs)
    quartiles = exact_quantiles(
        long_values(p, {c: F.col(c) for c in NUMERIC}, name="column"), ["column"], {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    ).drop("n")
    rest = unpivot_row(
        one,
        {
            c: {
                "n": F.col(f"{c}__n"),
                "mean": F.col(f"{c}__mean"),
                "sd": F.col(f"{c}__sd"),
                "min": F.col(f"{c}__min"),
                "max": F.col(f"{c}__max"),
            }
            for c in NUMERIC
        },
    )
    return rest.join(quartiles, "column", "left").select("column", "n", "mean", "sd", "min", "p25", "p50", "p75", "max")


DESCRIBED_TEXT = ["PassengerId", "HomePlanet", "CryoSleep", "Cabin", "Destination", "VIP", "Name", "Transported"]


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text or boolean column: non-NULL count, distinct values, top value and its frequency."""
    p = labelled_manifest(spark, data_dir, DESCRIBED_TEXT)
    counts = value_counts(p, {c: F.col(c) for c in DESCRIBED_TEXT})
    return top_per_column(counts).select(
        "column", F.col("total").alias("n"), "distinct", "top", "freq"
    )


COUNTED = ["HomePlanet", "CryoSleep", "Destination", "VIP", "Transported"]


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each value of the categorical columns and the label."""
    p = labelled_manifest(spark, data_dir, COUNTED)
    counts = value_counts(p, {c: F.col(c) for c in COUNTED})
    return counts.select("column", "value", "n", share_within(counts, "column").alias("share"))


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys, the highest multiplicity of a key and how many keys repeat."""
    raw = read_table(spark, data_dir, TRAIN, LABELLED_SCHEMA).select("PassengerId")
    per_key = raw.groupBy("PassengerId").agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(
        F.sum("_c").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.max("_c").alias("max_count"),
        F.count_if(F.col("_c") > 1).alias("repeated_keys"),
    )


def spend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amenity's total and share of all money billed, ranked from the largest."""
    p = labelled_manifest(spark, data_dir, SPEND)
    one = p.agg(*[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in SPEND])
    grand = row_total(SPEND)
    rows = unpivot_row(one, {c: {"total": F.col(c), "share": F.try_divide(F.col(c), grand)} for c in SPEND})
    # Five rows, one per amenity: ranking them needs no partitioning.
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc("column")))
    return rows.select("column", "total", "share", rank.cast("int").alias("rank"))


CROSSTAB_PAIRS = [
    ("HomePlanet", "deck"),
    ("CryoSleep", "Transported"),
    ("deck", "Transported"),
    ("HomePlanet", "Transported"),
    ("Destination", "Transported"),
    ("VIP", "Transported"),
    ("side", "Transported"),
]


def _attribute(name: str):
    if name == "deck":
        return deck()
    if name == "side":
        return side()
    return F.col(name)


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger counts per observed value pair of several attribute pairs."""
    p = labelled_manifest(spark, data_dir, [*COUNTED, "Cabin"])
    cells = F.array(
        *[
            F.struct(
                F.lit(f"{a}|{b}").alias("pair"),
                _attribute(a).cast("string").alias("a"),
                _attribute(b).cast("string").alias("b"),
            )
            for a, b in CROSSTAB_PAIRS
        ]
    )
    long = p.select(F.explode(cells).alias("_c")).select("_c.*")
    return (
        long.where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy("pair", "a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
    )


SHARE_ATTRIBUTES = ["HomePlanet", "Destination", "CryoSleep", "VIP", "deck"]


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's passengers as a percent of known values and of all passengers."""
    p = labelled_manifest(spark, data_dir, ["HomePlanet", "Destination", "CryoSleep", "VIP", "Cabin"])
    counts = value_counts(p, {a: _attribute(a) for a in SHARE_ATTRIBUTES}, name="attribute")
    total = p.agg(F.count(F.lit(1)).alias("_all"))
    known = F.sum("n").over(Window.partitionBy("attribute"))
    with_known = counts.withColumn("_known", known)
    return attach_scalars(with_known, total).select(
        "attribute",
        "value",
        "n",
        round_even(100.0 * F.col("n") / F.col("_known"), 2).alias("pct_known"),
        round_even(100.0 * F.col("n") / F.col("_all"), 2).alias("pct_all"),
    )


def _no_spend():
    cond = F.lit(True)
    for c in SPEND:
        cond = cond & F.coalesce(F.col(c) == 0, F.lit(True))
    return cond


def sleeper_spend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of sleepers, sleepers who spent, their summed spend, and awake non-spenders' share."""
    p = labelled_manifest(spark, data_dir, ["CryoSleep", *SPEND])
    asleep = F.col("CryoSleep")
    awake = ~F.col("CryoSleep")
    any_spend = F.lit(False)
    for c in SPEND:
        any_spend = any_spend | F.coalesce(F.col(c) > 0, F.lit(False))
    one = p.agg(
        F.count_if(asleep).alias("sleepers"),
        F.count_if(asleep & any_spend).alias("spending_sleepers"),
        F.coalesce(F.sum(F.when(asleep, total_spend())), F.lit(0.0)).alias("sleeper_spend"),
        F.count_if(awake).alias("awake"),
        F.count_if(awake & _no_spend()).alias("_awake_none"),
    )
    return one.select(
        "sleepers",
        "spending_sleepers",
        "sleeper_spend",
        "awake",
        F.try_divide(F.col("_awake_none"), F.col("awake")).cast("double").alias("awake_rate_no_spend"),
    )


def grouped_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, max, mean and median of total spend per deck."""
    rows = labelled_manifest(spark, data_dir, ["Cabin", *SPEND]).select(deck().alias("deck"), total_spend().alias("_t"))
    rows = rows.where(F.col("deck").isNotNull())
    stats = rows.groupBy("deck").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_t").alias("total"), F.max("_t").alias("max"), F.avg("_t").alias("mean")
    )
    return stats.join(exact_quantiles(rows, ["deck"], {"median": 0.5}, "_t").drop("n"), "deck")


def deck_spend_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deck, each amenity's share of the deck's spending by awake passengers (deck T left out)."""
    p = labelled_manifest(spark, data_dir, ["CryoSleep", "Cabin", *SPEND])
    rows = p.where(~F.col("CryoSleep")).select(
        deck().alias("deck"), *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SPEND]
    ).where(F.col("deck").isNotNull() & (F.col("deck") != "T"))
    sums = rows.groupBy("deck").agg(*[F.sum(c).alias(c) for c in SPEND])
    all_five = row_total(SPEND)
    long = sums.select(
        "deck",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.try_divide(F.col(c), all_five).alias("share")) for c in SPEND])
        ).alias("_s"),
    )
    return long.select("deck", "_s.column", F.col("_s.share").cast("double").alias("share"))


DECKS = ["A", "B", "C", "D", "E", "F", "G"]


def amenity_by_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per amenity and one column per deck: the amenity's share of the deck's spending by awake passengers."""
    p = labelled_manifest(spark, data_dir, ["CryoSleep", "Cabin", *SPEND]).where(~F.col("CryoSleep"))
    sums = p.agg(*[F.sum(F.when(deck() == d, F.coalesce(F.col(c), F.lit(0.0)))).alias(f"{c}_{d}") for c in SPEND for d in DECKS])
    share = {
        c: {d: F.try_divide(F.col(f"{c}_{d}"), row_total([f"{x}_{d}" for x in SPEND])) for d in DECKS} for c in SPEND
    }
    return unpivot_row(sums, share, name="amenity")


def first_passengers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` passengers with the lowest keys, with all columns."""
    return head_rows(labelled_manifest(spark, data_dir), ["PassengerId"], n)


CORRELATED = ["CryoSleep", "Age", "VIP", "RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck", "Transported"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r of every pair of numeric and boolean columns (lower triangle)."""
    p = labelled_manifest(spark, data_dir, CORRELATED).select(*[F.col(c).cast("double").alias(c) for c in CORRELATED])
    pairs = [(a, b) for i, a in enumerate(CORRELATED) for b in CORRELATED[:i]]
    aggs = []
    for a, b in pairs:
        parts = pearson(F.col(b), F.col(a))
        aggs += [parts["n"].alias(f"{a}__{b}__n"), parts["r"].alias(f"{a}__{b}__r")]
    one = p.agg(*aggs)
    rows = unpivot_row(
        one,
        {f"{a}|{b}": {"n": F.col(f"{a}__{b}__n").cast("bigint"), "r": F.col(f"{a}__{b}__r")} for a, b in pairs},
        name="_pair",
    )
    return rows.select(
        F.split("_pair", "\\|")[0].alias("a"),
        F.split("_pair", "\\|")[1].alias("b"),
        "n",
        F.when(F.col("n") >= 2, F.col("r")).alias("r"),
    )


TOP_COLUMNS = ["HomePlanet", "Destination", "Cabin", "deck", "Name"]


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each categorical column with its count and share."""
    p = labelled_manifest(spark, data_dir, ["HomePlanet", "Destination", "Cabin", "Name"])
    counts = value_counts(p, {c: _attribute(c) for c in TOP_COLUMNS})
    return top_per_column(counts).select(
        "column", F.col("top").alias("value"), F.col("freq").alias("n"), (F.col("freq") / F.col("total")).alias("share")
    )


def decks_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decks ordered by mean total spend, with their transported rate."""
    rows = labelled_manifest(spark, data_dir, ["Cabin", *SPEND, "Transported"]).select(deck().alias("deck"), total_spend().alias("_t"), "Transported")
    per_deck = (
        rows.where(F.col("deck").isNotNull())
        .groupBy("deck")
        .agg(F.avg("_t").alias("mean_spend"), F.avg(F.col("Transported").cast("double")).alias("rate"))
    )
    # One row per deck: the ordering runs over a small aggregate, not over passengers.
    position = F.row_number().over(Window.orderBy(F.asc("mean_spend"), F.asc("deck")))
    return per_deck.select("deck", position.cast("int").alias("position"), "mean_spend", "rate")


def _rate_attributes():
    _, label = band("Age", AGE_EDGES, AGE_LABELS)
    return {
        "HomePlanet": F.col("HomePlanet"),
        "CryoSleep": F.col("CryoSleep"),
        "Destination": F.col("Destination"),
        "VIP": F.col("VIP"),
        "deck": deck(),
        "side": side(),
        "age_band": label,
    }


def transported_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share transported for each value of each categorical attribute and age band."""
    p = labelled_manifest(spark, data_dir, [*COUNTED, "Cabin", "Age"])
    long = long_cells(p, _rate_attributes(), keep=["Transported"], name="attribute")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("Transported").cast("double")).alias("rate"))
    )


DRIFT_COLUMNS = ["HomePlanet", "CryoSleep", "Destination", "VIP", "deck"]


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each categorical value's share in the labelled and unlabelled manifests, and the difference."""
    cells = {c: _attribute(c) for c in DRIFT_COLUMNS}
    columns = ["HomePlanet", "CryoSleep", "Destination", "VIP", "Cabin"]
    sides = []
    for tag, frame in (
        ("train", labelled_manifest(spark, data_dir, columns)), ("test", unlabelled_manifest(spark, data_dir, columns))
    ):
        sides.append(long_cells(frame, cells).withColumn("_side", F.lit(tag)))
    both = sides[0].unionByName(sides[1])
    counts = both.groupBy("column", "value").agg(
        F.count_if(F.col("_side") == "train").alias("_train"),
        F.count_if(F.col("_side") == "test").alias("_test"),
    )
    totals = both.agg(
        (F.count_if(F.col("_side") == "train") / len(DRIFT_COLUMNS)).alias("_train_all"),
        (F.count_if(F.col("_side") == "test") / len(DRIFT_COLUMNS)).alias("_test_all"),
    )
    shares = attach_scalars(counts, totals).select(
        "column",
        "value",
        F.coalesce(F.try_divide(F.col("_train"), F.col("_train_all")), F.lit(0.0)).alias("train_share"),
        F.coalesce(F.try_divide(F.col("_test"), F.col("_test_all")), F.lit(0.0)).alias("test_share"),
    )
    return shares.withColumn("diff", F.col("test_share") - F.col("train_share"))


def awake_nonspender_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deck, the share of awake passengers who spend nothing, for all ages and for adults."""
    p = labelled_manifest(spark, data_dir, ["CryoSleep", "Cabin", "Age", *SPEND])
    rows = p.where(~F.col("CryoSleep")).select(
        deck().alias("deck"), _no_spend().alias("_none"), F.coalesce(F.col("Age") >= 18, F.lit(False)).alias("_adult")
    ).where(F.col("deck").isNotNull())
    return rows.groupBy("deck").agg(
        F.count(F.lit(1)).alias("awake"),
        (F.count_if(F.col("_none")) / F.count(F.lit(1))).alias("rate_all"),
        F.try_divide(F.count_if(F.col("_none") & F.col("_adult")), F.count_if(F.col("_adult")))
        .cast("double")
        .alias("rate_adult"),
    )

