"""The manifest cleaning recipe: prepare, impute in a fixed order, finalize.

``clean`` turns a raw manifest (14 columns, or 13 without the label) into the
22-column clean table. The order of the fill steps is part of the result,
since each step reads the output of the one before:

1. prepare: flags typed, total spend, optional log, key and cabin expanded
2. optional outlier drop (lone young travellers, deck T)
3. safe rules: sleepers bill nothing, spenders were awake, deck rules
4. probable rules (``proba_imp``): VIP false, sleep from age
5. group modes for destination, planet and cabin parts
6. awake passengers whose known bills are all zero bill nothing
7. spend statistics (deck or group, mean or median)
8. age statistics, then the name placeholder
9. finalize: leftover flag and age, integer age, total, log prefixes, flags

Two readings of the rules exist (``rules``): ``"as_coded"`` reproduces the
historical code, where the flag cast turns a missing flag into true and the
position loses every zero; ``"as_documented"`` keeps missing flags missing,
reads positions as plain numbers and applies the child rule.

Lineage: with ``materialize`` (the default) the table is stored in the
session's checkpoint folder once the group fills are done. The later deck and
table statistics each read that table twice (to aggregate and to join back),
so without the cut every later step would recompute the whole cascade.

Shuffles: each row moves once, to the task of its travel group (large groups are
spread, see ``stowage.operators.groups``). There re-sent copies are dropped and
group sizes, modes, spend and age statistics are taken. The deck
statistics, after a check of their size, and the table means are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions import group_number, group_position, part, round_even, row_total
from stowage.operators.groups import SPREAD, gathered, with_gathered_facts, with_gathered_modes
from stowage.operators.impute import fill_constants, fill_from_key_stat, fill_from_table_stat, fill_where
from stowage.operators.rows import drop_where
from stowage.session import output_dir
from stowage.sources.manifest import SPEND, labelled_manifest
from stowage.sources.sinks import new_folder, stored, write_table

EXPENSE_STRATEGIES = ("mean", "median", "group_mean", "group_median")
AGE_STRATEGIES = ("mean", "median", "group_mean")
RULE_MODES = ("as_coded", "as_documented")

# Defaults for the group-mode fill when a group offers no value.
MODE_DEFAULTS = {
    "Destination": "TRAPPIST-1e",
    "HomePlanet": "Earth",
    "Deck": "F",
    "Side": "Missing",
    "CabinNum": "Missing",
}
SPEND_TOTAL = "TotalExp"
LOG_PREFIX = "Log"


@dataclass(frozen=True)
class CleanOptions:
    """Options of the cleaning recipe, validated up front."""

    log_transform_exp: bool = False
    proba_imp: bool = True
    expense_strat: str = "group_mean"
    age_strat: str = "group_mean"
    drop_outliers: bool = False
    rules: str = "as_coded"
    outlier_age: float = 12
    materialize: bool = True

    def __post_init__(self):
        if self.expense_strat not in EXPENSE_STRATEGIES:
            raise ValueError(f"expense_strat must be one of {EXPENSE_STRATEGIES}, got {self.expense_strat!r}")
        if self.age_strat not in AGE_STRATEGIES:
            raise ValueError(f"age_strat must be one of {AGE_STRATEGIES}, got {self.age_strat!r}")
        if self.rules not in RULE_MODES:
            raise ValueError(f"rules must be one of {RULE_MODES}, got {self.rules!r}")


def _as_coded(options: CleanOptions) -> bool:
    return options.rules == "as_coded"


def by_group(manifest: DataFrame) -> DataFrame:
    """A raw manifest without re-sent copies, gathered by travel group for ``prepare`` and ``impute``."""
    return gathered(manifest.withColumn("GroupID", group_number("PassengerId")), "GroupID", "PassengerId").distinct()


def prepare(df: DataFrame, log_transform_exp: bool = False, rules: str = "as_coded") -> DataFrame:
    """14 (or 13) raw columns become 20 (or 19): typed flags, total, key and cabin parts.

    Under ``as_coded`` a missing flag becomes true (the historical cast).
    GroupSize is the highest position in the group, taken over all rows given.
    A table from ``by_group`` stays gathered.
    """
    coded = rules == "as_coded"
    raw = [c for c in df.columns if c not in ("Cabin", "GroupID", SPREAD)]
    placed = [c for c in df.columns if c == SPREAD]
    if not placed:
        df = gathered(df.withColumn("GroupID", group_number("PassengerId")), "GroupID", "PassengerId")
    flags = {c: (F.coalesce(F.col(c), F.lit(True)) if coded else F.col(c)).cast("boolean") for c in ("CryoSleep", "VIP")}
    out = df.withColumns(flags).withColumn(SPEND_TOTAL, row_total(SPEND))
    if log_transform_exp:
        out = out.withColumns({c: F.log1p(c) for c in [*SPEND, SPEND_TOTAL]})
    out = out.withColumn("GroupPos", group_position("PassengerId", strip_all_zeros=coded))
    out = with_gathered_facts(out, "GroupID", {"GroupSize": F.max("GroupPos")})
    out = out.withColumns(
        {"Deck": part("Cabin", "/", 0), "CabinNum": part("Cabin", "/", 1), "Side": part("Cabin", "/", 2)}
    )
    return out.select(*raw, SPEND_TOTAL, "GroupID", "GroupPos", "GroupSize", "Deck", "CabinNum", "Side", *placed)


def _row_rules(df: DataFrame, options: CleanOptions) -> DataFrame:
    """Steps 3, 4 and 6: rules that read only the row itself."""
    out = fill_where(df, SPEND, F.col("CryoSleep"), 0.0)
    out = fill_where(out, ["CryoSleep"], F.col(SPEND_TOTAL) > 0, False)
    if not _as_coded(options):
        out = fill_where(out, SPEND, ~F.col("CryoSleep") & (F.col("Age") <= 12), 0.0)
    out = fill_where(out, ["VIP"], F.col("Deck") == "G", False)
    out = fill_where(out, ["HomePlanet"], F.col("Deck") == "G", "Earth")
    out = fill_where(out, ["HomePlanet"], F.col("Deck").isin("A", "B", "C"), "Europa")
    if options.proba_imp:
        out = fill_constants(out, {"VIP": False})
        out = fill_where(out, ["CryoSleep"], F.col("Age") <= 12, False)
        out = fill_where(out, ["CryoSleep"], F.col("Age") > 12, True)
        if not _as_coded(options):
            out = fill_where(out, SPEND, F.col("CryoSleep"), 0.0)
    return out


def _rest_zero_rule(df: DataFrame) -> DataFrame:
    """Awake, every known bill zero, at least one bill missing: missing bills become 0."""
    all_zero = F.lit(True)
    any_null = F.lit(False)
    for c in SPEND:
        all_zero = all_zero & F.coalesce(F.col(c) == 0, F.lit(True))
        any_null = any_null | F.col(c).isNull()
    return fill_where(df, SPEND, ~F.col("CryoSleep") & all_zero & any_null, 0.0)


def _group_fills(df: DataFrame, options: CleanOptions) -> DataFrame:
    """Step 5 and the group parts of steps 7 and 8, all from the same rows of a gathered table."""
    key = "GroupID"
    mode_cols = list(MODE_DEFAULTS)
    aggs: dict[str, Column] = {}
    spend_group = options.expense_strat in ("group_mean", "group_median")
    if spend_group:
        stat = F.avg if options.expense_strat == "group_mean" else F.median
        aggs |= {f"_g_{c}": stat(c) for c in SPEND}
    if options.age_strat == "group_mean":
        aggs["_g_Age"] = F.avg("Age")
    joined = with_gathered_modes(with_gathered_facts(df, key, aggs) if aggs else df, key, mode_cols, tie_col="PassengerId")
    filled = {
        c: F.coalesce(F.col(c), F.when(F.col("_rows") > 1, F.col(f"mode_{c}")), F.lit(d))
        for c, d in MODE_DEFAULTS.items()
    }
    out = joined.withColumns(filled)
    drop = ["_rows", *[f"mode_{c}" for c in mode_cols]]
    if spend_group:
        multi = F.col("GroupSize") > 1
        out = out.withColumns(
            {c: F.when(F.col(c).isNull() & F.coalesce(multi, F.lit(False)), F.col(f"_g_{c}")).otherwise(F.col(c))
             for c in SPEND}
        )
        drop += [f"_g_{c}" for c in SPEND]
    if options.age_strat == "group_mean":
        out = out.withColumnRenamed("_g_Age", "_group_age")
    return out.drop(*drop)


def impute(prepared: DataFrame, options: CleanOptions | None = None, **kwargs) -> DataFrame:
    """Fill missing values of a prepared manifest by the ordered cascade of rules and statistics."""
    options = options or CleanOptions(**kwargs)
    columns = [c for c in prepared.columns if c != SPREAD]
    df = prepared if SPREAD in prepared.columns else gathered(prepared, "GroupID", "PassengerId")
    if options.drop_outliers:
        df = drop_where(
            df,
            [(F.col("GroupSize") == 1) & (F.col("Age") < options.outlier_age), F.col("Deck") == "T"],
        )
    df = _row_rules(df, options)
    if not options.proba_imp:
        return df.select(*columns)
    df = _group_fills(_rest_zero_rule(df), options)
    if options.materialize:
        df = stored(df.drop(SPREAD))
    # Every later statistic is taken from this table: deck bills do not depend on
    # ages and the ages used do not depend on bills, so no step re-reads another.
    base = df
    if options.expense_strat in ("mean", "median"):
        df = fill_from_key_stat(df, "Deck", SPEND, options.expense_strat, source=base, few_keys=True)
    else:
        df = fill_from_key_stat(df, "Deck", SPEND, "median", rows=F.col("GroupSize") == 1, source=base, few_keys=True)
    if options.age_strat in ("mean", "median"):
        df = fill_from_table_stat(df, ["Age"], options.age_strat, rounding=0, source=base)
    else:
        df = df.withColumn(
            "Age",
            F.when(F.col("Age").isNull() & (F.col("GroupSize") > 1), round_even(F.col("_group_age"), 0)).otherwise(
                F.col("Age")
            ),
        ).drop("_group_age")
        lone = F.col("GroupSize") == 1
        df = fill_from_table_stat(df, ["Age"], "mean", rows=lone, over=lone, rounding=0, source=base)
    return fill_constants(df, {"Name": "Missing"}).select(*columns)


def finalize(imputed: DataFrame, was_log_transf: bool = False) -> DataFrame:
    """Last fills, integer age, recomputed total, log prefixes and the two flags (22 columns)."""
    df = fill_constants(imputed, {"CryoSleep": False})
    df = fill_from_table_stat(df, ["Age"], "mean", rounding=0)
    df = df.withColumn("Age", F.col("Age").cast("bigint"))
    if was_log_transf:
        df = df.withColumns({c: F.expm1(c) for c in SPEND})
        df = df.withColumn(SPEND_TOTAL, row_total(SPEND))
        df = df.withColumns({c: F.log1p(c) for c in [*SPEND, SPEND_TOTAL]})
        df = df.withColumnsRenamed({c: f"{LOG_PREFIX}{c}" for c in [*SPEND, SPEND_TOTAL]})
        total = f"{LOG_PREFIX}{SPEND_TOTAL}"
    else:
        df = df.withColumn(SPEND_TOTAL, row_total(SPEND))
        total = SPEND_TOTAL
    return df.withColumns({"NoExpenses": F.col(total) == 0, "Alone": F.col("GroupSize") == 1})


def clean(df: DataFrame, options: CleanOptions | None = None, **kwargs) -> DataFrame:
    """Prepare, impute and finalize a raw manifest; re-sent copies of a row count once."""
    options = options or CleanOptions(**kwargs)
    prepared = prepare(by_group(df), options.log_transform_exp, options.rules)
    imputed = impute(prepared, options)
    return finalize(imputed, options.log_transform_exp)


def prepare_passengers(spark, data_dir: str) -> DataFrame:
    """The labelled manifest prepared: typed flags, total spend, key and cabin parts (20 columns)."""
    return prepare(by_group(labelled_manifest(spark, data_dir, distinct=False))).drop(SPREAD)


def impute_passengers(spark, data_dir: str) -> DataFrame:
    """The labelled manifest prepared and imputed with the default options (20 columns)."""
    options = CleanOptions()
    return impute(prepare(by_group(labelled_manifest(spark, data_dir, distinct=False)), options.log_transform_exp, options.rules), options)


def finalize_passengers(spark, data_dir: str) -> DataFrame:
    """The labelled manifest prepared, imputed and finalized with log-scaled spend (22 columns)."""
    options = CleanOptions(log_transform_exp=True)
    imputed = impute(prepare(by_group(labelled_manifest(spark, data_dir, distinct=False)), True, options.rules), options)
    return finalize(imputed, was_log_transf=True)


def clean_passengers(spark, data_dir: str) -> DataFrame:
    """The whole cleaning job with default options on the labelled manifest (22 columns).

    The clean table is written to a new folder of the session's output folder and read from there.
    """
    path = new_folder(output_dir(spark), "clean-passengers")
    write_table(clean(labelled_manifest(spark, data_dir, distinct=False)), path)
    return spark.read.parquet(path)
