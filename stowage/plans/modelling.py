"""Modelling jobs: model tables, encoders, folds, tree ensembles, out-of-bag and cross-validated accuracy.

Both manifests are cleaned separately, each with its own statistics, as the
manifest process requires; category vocabularies are fitted on the labelled
manifest only and applied to the unlabelled one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.operators.encode import (
    apply_vocabulary,
    fit_vocabulary,
    one_hot_vectors,
    vocabulary_sizes,
)
from stowage.operators.impute import fill_constants, fill_from_key_stat
from stowage.operators.models import (
    accuracy,
    assemble,
    best_split,
    boosting,
    fit_in_parallel,
    forest,
    forests,
    hashed_unit,
    poisson_one,
    probability_of_one,
    stratified_folds as fold_assignment,
    training_input,
    with_forest_probability,
)
from stowage.operators.profile import long_cells, value_counts
from stowage.operators.rows import drop_null_rows
from stowage.plans.cleaning import CleanOptions, clean
from stowage.plans.derive import deck, side
from stowage.session import cut_lineage, output_dir
from stowage.sources.csv_lines import LINE_SCHEMA, first_valid, parsed_lines
from stowage.sources.manifest import (
    COLUMNS,
    CSV_LINES,
    SPEND,
    TEST,
    labelled_manifest,
    read_table,
    table_path,
    unlabelled_manifest,
)
from stowage.sources.sinks import new_folder, stored, write_predictions_csv
from stowage.streaming.scoring import fit_scorer, scored_passengers, start_scoring

KEY = "PassengerId"
LABEL = "Transported"
FOREST_OPTIONS = CleanOptions(expense_strat="group_median", age_strat="group_mean")
BOOST_OPTIONS = CleanOptions(expense_strat="group_median", age_strat="group_mean", log_transform_exp=True)
ONE_HOT = ["HomePlanet", "Destination", "Deck", "Side"]
FOREST_NUMERIC = ["CryoSleep", "Age", *SPEND, "TotalExp", "GroupID", "GroupSize", "NoExpenses"]
BOOST_NUMERIC = ["Age", *[f"Log{c}" for c in SPEND], "LogTotalExp"]
BOOST_CODED = ["HomePlanet", "Destination", "Deck", "Side", "VIP", "CryoSleep", "NoExpenses", "Alone",
               "GroupSize", "GroupPos"]
ORDERED = ["GroupSize", "GroupPos"]  # numbers whose order matters; the other coded columns are categories
SMALL_VOCABULARY = 10_000
DEFAULT_TREES = 1100
DEFAULT_BAGS = 40
TUNING_GRID = (
    {"max_iter": 120, "step_size": 0.075, "min_instances": 6},
    {"max_iter": 60, "step_size": 0.15, "min_instances": 6},
)


def _model_ready(df: DataFrame, spend_cols: list[str]) -> DataFrame:
    """Fill what the cleaning leaves missing (bills of groups with no known bill): deck median, then 0."""
    out = fill_from_key_stat(df, "Deck", spend_cols, "median", few_keys=True)
    return fill_constants(out, {c: 0.0 for c in spend_cols})


def cleaned_pair(spark: SparkSession, data_dir: str, options: CleanOptions) -> tuple[DataFrame, DataFrame]:
    """Both manifests cleaned with their own statistics and made model-ready."""
    manifests = (read(spark, data_dir, distinct=False) for read in (labelled_manifest, unlabelled_manifest))
    return tuple(model_ready(m, options) for m in manifests)


def model_ready(manifest: DataFrame, options: CleanOptions) -> DataFrame:
    """A manifest cleaned by its own statistics, without missing amounts; stored, as encoders and models both read it."""
    spend = [f"Log{c}" for c in SPEND] if options.log_transform_exp else list(SPEND)
    return stored(_model_ready(clean(manifest, options), spend))


def forest_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """One-hot model tables (levels from the labelled manifest; unseen levels give zeros) and feature names.

    Deck T and a missing side get no slot.
    """
    unused = {"Deck": "T", "Side": "Missing"}
    tables = [
        df.withColumns({c: F.nullif(F.col(c), F.lit(v)) for c, v in unused.items()})
        for df in cleaned_pair(spark, data_dir, FOREST_OPTIONS)
    ]
    train_x, test_x = one_hot_vectors(tables, ONE_HOT)
    return train_x, test_x, [*FOREST_NUMERIC, *[c for c in ONE_HOT if c in train_x.columns]]


def boosting_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[str], dict[str, int]]:
    """Label-coded model tables with log-scaled spend (codes fitted on the labelled manifest).

    Also returns the columns that the booster splits as categories, with their
    level counts. Group size and position are ordered numbers and need no code.
    """
    return booster_inputs(*cleaned_pair(spark, data_dir, BOOST_OPTIONS))


def booster_inputs(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame, list[str], dict[str, int]]:
    """``boosting_tables`` for two cleaned manifests."""
    coded = [c for c in BOOST_CODED if c not in ORDERED]
    vocab = cut_lineage(fit_vocabulary(train, coded))
    sizes = vocabulary_sizes(vocab)
    small = sum(sizes.values()) <= SMALL_VOCABULARY
    categorical = {c: sizes[c] for c in coded if sizes.get(c, 0)}
    return (apply_vocabulary(train, vocab, coded, small=small), apply_vocabulary(test, vocab, coded, small=small),
            [*BOOST_NUMERIC, *BOOST_CODED], categorical)


def build_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both manifests cleaned, one-hot encoded and pruned to the forest's features, tagged by split.

    Categories are sparse vectors with a slot per level of the labelled manifest.
    """
    train_x, test_x, features = forest_tables(spark, data_dir)
    keep = [KEY, *features]
    return train_x.select(*keep, F.lit("train").alias("split"), F.col(LABEL).cast("int").alias("label")).unionByName(
        test_x.select(*keep, F.lit("test").alias("split"), F.lit(None).cast("int").alias("label"))
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled manifest as (PassengerId, features, label) for the booster.

    ``features`` is one vector per passenger: logged spend and age, then the
    label codes; the codes with few levels are marked as categorical slots in
    the vector's ML attribute metadata, which MLlib's trees honour.
    """
    train_x, _, features, categorical = boosting_tables(spark, data_dir)
    return assemble(train_x, features, LABEL, keep=[KEY], categorical=categorical)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of planet, destination, deck and side fitted on the labelled manifest, applied to the unlabelled one."""
    cols = ["HomePlanet", "Destination", "Deck", "Side"]
    train = labelled_manifest(spark, data_dir, ["HomePlanet", "Destination", "Cabin"]).select(
        "HomePlanet", "Destination", deck().alias("Deck"), side().alias("Side"))
    test = unlabelled_manifest(spark, data_dir, ["HomePlanet", "Destination", "Cabin"]).select(
        KEY, "HomePlanet", "Destination", deck().alias("Deck"), side().alias("Side"))
    vocab = cut_lineage(fit_vocabulary(train, cols))
    small = sum(vocabulary_sizes(vocab).values()) <= SMALL_VOCABULARY
    coded = apply_vocabulary(test, vocab, cols, unseen=-1, small=small)
    return coded.select(KEY, *cols)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each labelled passenger's fold in 1..k, balanced within each outcome class."""
    p = labelled_manifest(spark, data_dir, [LABEL]).select(KEY, LABEL)
    return fold_assignment(p, KEY, LABEL, k)


def _predict_frame(model, test_x: DataFrame, features: list[str]) -> DataFrame:
    scored = model.transform(assemble(test_x, features, keep=[KEY]))
    return scored.select(KEY, (F.col("prediction") == 1.0).alias(LABEL))


def _written(predictions: DataFrame, out_path: str | None) -> DataFrame:
    """Predictions, computed once and written as CSV to ``out_path`` or a new folder of the session's output folder."""
    predictions = cut_lineage(predictions)
    write_predictions_csv(predictions, out_path or new_folder(output_dir(predictions.sparkSession), "predictions"))
    return predictions


def train_forest_predict(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES,
                         out_path: str | None = None) -> DataFrame:
    """Fit an entropy forest (depth 9, square-root feature share) and predict every unlabelled passenger."""
    train_x, test_x, features = forest_tables(spark, data_dir)
    data = training_input(assemble(train_x, features, LABEL, keep=[KEY]))
    scored = with_forest_probability(forests(num_trees, data), assemble(test_x, features, keep=[KEY]), "_p")
    return _written(scored.select(KEY, (F.col("_p") > 0.5).alias(LABEL)), out_path)


def train_boosting_predict(spark: SparkSession, data_dir: str, max_iter: int = 120,
                           out_path: str | None = None) -> DataFrame:
    """Fit boosted trees (120 rounds, rate 0.075, 6 rows per leaf) on label codes and predict every unlabelled passenger."""
    train_x, test_x, features, categorical = boosting_tables(spark, data_dir)
    data = training_input(assemble(train_x, features, LABEL, keep=[KEY], categorical=categorical))
    model = boosting(max_iter=max_iter).fit(data)
    return _written(_predict_frame(model, test_x, features), out_path)


def predict_from_exports(spark: SparkSession, data_dir: str, max_iter: int = 120,
                         out_path: str | None = None) -> DataFrame:
    """From raw export lines to predictions: labelled files train the booster, passengers of the others are predicted."""
    parsed = cut_lineage(parsed_lines(read_table(spark, data_dir, CSV_LINES, LINE_SCHEMA)))
    known = first_valid(parsed.where("labelled")).drop("labelled").where(F.col(LABEL).isNotNull())
    asked = first_valid(parsed.where("NOT labelled")).drop("labelled", LABEL)
    train_x, test_x, features, categorical = booster_inputs(model_ready(known, BOOST_OPTIONS), model_ready(asked, BOOST_OPTIONS))
    data = training_input(assemble(train_x, features, LABEL, keep=[KEY], categorical=categorical))
    return _written(_predict_frame(boosting(max_iter=max_iter).fit(data), test_x, features), out_path)


def score_arrivals(spark: SparkSession, data_dir: str, max_iter: int = 60) -> DataFrame:
    """Store a model fitted on the labelled manifest and score the unlabelled one with it as a stream."""
    run = new_folder(output_dir(spark), "arrivals")
    model, out, progress = (f"{run}/{part}" for part in ("model", "predictions", "progress"))
    fit_scorer(labelled_manifest(spark, data_dir), max_iter).write().save(model)
    arrivals = table_path(data_dir, TEST) + "*"  # as a pattern: a stream takes a plain path only if it is a folder
    start_scoring(spark, arrivals, model, out, progress).awaitTermination()
    return scored_passengers(spark, out)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booster's inputs by kind; for categories their levels, and unlabelled passengers with a value never trained on."""
    train, test = cleaned_pair(spark, data_dir, BOOST_OPTIONS)
    cells = {c: F.col(c) for c in BOOST_CODED}
    seen = long_cells(train, cells).where("value IS NOT NULL").distinct()
    new = value_counts(test, cells).join(seen, ["column", "value"], "left_anti")  # a value may be held by most passengers
    inputs = [(c, c in BOOST_CODED) for c in [*BOOST_NUMERIC, *BOOST_CODED]]
    out = spark.createDataFrame(inputs, "column string, categorical boolean")
    for rows, count in ((seen, F.count(F.lit(1)).alias("levels")), (new, F.sum("n").alias("unseen"))):
        out = out.join(rows.groupBy("column").agg(count), "column", "left")
    number = lambda c: F.when(F.col("categorical"), F.coalesce(F.col(c), F.lit(0))).alias(c)
    return out.select(F.col("column").alias("feature"), "categorical", number("levels"), number("unseen"))


def tune_boosting(spark: SparkSession, data_dir: str, grid: Sequence[dict] = TUNING_GRID, k: int = 5) -> DataFrame:
    """Accuracy of each booster setting over the same k stratified folds, best first."""
    train = model_ready(labelled_manifest(spark, data_dir, distinct=False), BOOST_OPTIONS)
    train_x, _, features, categorical = booster_inputs(train, train)
    folds = fold_assignment(train_x.select(KEY, LABEL), KEY, LABEL, k)
    data = training_input(assemble(train_x, features, LABEL, keep=[KEY], categorical=categorical).join(folds, KEY))

    def score(setting: dict, fold: int, model) -> tuple[str, float]:
        result = accuracy(model.transform(data.where(F.col("fold") == fold))).first()
        return ", ".join(f"{n}={v}" for n, v in sorted(setting.items())), result["accuracy"]

    fitted = [(s, i, m) for s in grid for i, m in enumerate(boosting(**s).fit_folds(data, k), start=1)]
    scores = fit_in_parallel([lambda f=f: score(*f) for f in fitted])
    per_setting = spark.createDataFrame(scores, "setting string, accuracy double").groupBy("setting").agg(
        F.avg("accuracy").alias("mean_accuracy"), F.min("accuracy").alias("min_accuracy"), F.max("accuracy").alias("max_accuracy")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("mean_accuracy"), "setting"))  # one row per setting
    return per_setting.withColumn("rank", rank.cast("int"))


def boosting_cross_validation(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 120) -> DataFrame:
    """Accuracy of the boosted model on each of k stratified folds (fold 0: the mean of the k)."""
    train_x, _, features, categorical = boosting_tables(spark, data_dir)
    folds = fold_assignment(train_x.select(KEY, LABEL), KEY, LABEL, k)
    data = training_input(assemble(train_x, features, LABEL, keep=[KEY], categorical=categorical).join(folds, KEY))
    scored = None
    for i, model in enumerate(boosting(max_iter=max_iter).fit_folds(data, k), start=1):
        part = model.transform(data.where(F.col("fold") == i)).select(F.lit(i).alias("fold"), "label", "prediction")
        scored = part if scored is None else scored.unionByName(part)
    per_fold = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )
    overall = per_fold.agg(F.lit(0).alias("fold"), F.sum("rows").alias("rows"), F.avg("accuracy").alias("accuracy"))
    return per_fold.unionByName(overall).select(F.col("fold").cast("int"), F.col("rows").cast("bigint"), "accuracy")


def forest_oob_accuracy(spark: SparkSession, data_dir: str, bags: int = DEFAULT_BAGS, seed: int = 123) -> DataFrame:
    """Out-of-bag accuracy: each passenger scored only by trees whose bootstrap sample missed it.

    Each tree has a bootstrap sample of its own: how often a passenger is drawn for
    tree b is Poisson(1) from a seeded hash of (key, b), as in MLlib's own forests.
    """
    train_x, _, features = forest_tables(spark, data_dir)
    data = assemble(train_x, features, LABEL, keep=[KEY])
    weights = {f"_w{b}": poisson_one(hashed_unit(F.col(KEY), b, seed)) for b in range(bags)}
    data = training_input(data.withColumns(weights))
    jobs = [
        lambda b=b: forest(1, seed=seed + b, weight_col=f"_w{b}", bootstrap=False).fit(data.where(F.col(f"_w{b}") > 0))
        for b in range(bags)
    ]
    models = fit_in_parallel(jobs)
    oob = None
    for b, model in enumerate(models):
        part = model.transform(data.where(F.col(f"_w{b}") == 0)).select(KEY, "label", probability_of_one().alias("_p"))
        oob = part if oob is None else oob.unionByName(part)
    per_passenger = oob.groupBy(KEY).agg(F.first("label").alias("label"), F.avg("_p").alias("_p"))
    scored = per_passenger.agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(((F.col("_p") > 0.5).cast("double") == F.col("label")).cast("double")).alias("oob_accuracy"),
    )
    total = data.agg(F.count(F.lit(1)).alias("_all"))
    return scored.join(F.broadcast(total), how="inner").select(
        F.lit(bags).cast("bigint").alias("bags"),
        "scored",
        (F.col("_all") - F.col("scored")).alias("never_oob"),
        "oob_accuracy",
    )


def best_age_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age threshold that best separates sleepers from awake passengers among those who spent nothing."""
    p = labelled_manifest(spark, data_dir, ["Age", "CryoSleep", *SPEND])
    strict_zero = F.lit(True)
    for c in SPEND:
        strict_zero = strict_zero & F.col(c).isNotNull() & (F.col(c) == 0)
    rows = p.where(strict_zero & F.col("Age").isNotNull() & F.col("CryoSleep").isNotNull())
    counts = rows.groupBy("Age").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("CryoSleep")).alias("pos"))
    best = best_split(counts, "Age", "n", "pos")
    return best.select("threshold", "n_left", "n_right", F.col("share_left").alias("sleep_share_left"),
                       F.col("share_right").alias("sleep_share_right"), "cost")


TREE_FEATURE_SOURCE = ["CryoSleep", "VIP", "Age", *SPEND, "Transported"]


def _planet_tree(spark: SparkSession, data_dir: str):
    p = drop_null_rows(labelled_manifest(spark, data_dir, nan_as_null=False), COLUMNS)
    rows = p.select(KEY, "HomePlanet", "Destination", deck().alias("deck"), side().alias("side"), *TREE_FEATURE_SOURCE)
    hot = ["Destination", "deck", "side"]
    encoded, = one_hot_vectors([rows], hot)
    features = [*[c for c in hot if c in encoded.columns], *TREE_FEATURE_SOURCE]
    indexer = StringIndexer(inputCol="HomePlanet", outputCol="label", stringOrderType="alphabetAsc").fit(encoded)
    data = training_input(assemble(indexer.transform(encoded), features, "label", keep=[KEY, "HomePlanet"]))
    # A child of at least 50 rows means no node under 100 rows is ever split.
    tree = DecisionTreeClassifier(maxDepth=4, impurity="gini", minInstancesPerNode=50, seed=123,
                                  labelCol="label", featuresCol="features").fit(data)
    return tree, data, indexer.labels


def planet_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete passenger's home planet as predicted by a depth-4 Gini tree."""
    tree, data, labels = _planet_tree(spark, data_dir)
    scored = tree.transform(data)
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return named.select(KEY, "predicted")


def tree_leaf_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (leaf, planet), the leaf's size and its Gini impurity, for the home-planet rule tree."""
    tree, data, _ = _planet_tree(spark, data_dir)
    leaves = tree.setLeafCol("leaf").transform(data).select(F.col("leaf").cast("int").alias("leaf"), "HomePlanet")
    counts = leaves.groupBy("leaf", "HomePlanet").agg(F.count(F.lit(1)).alias("n"))
    # One row per (leaf, planet): at most 16 leaves, so the per-leaf window is tiny.
    per_leaf = Window.partitionBy("leaf")
    leaf_rows = F.sum("n").over(per_leaf)
    gini = 1 - F.sum((F.col("n") / leaf_rows) * (F.col("n") / leaf_rows)).over(per_leaf)
    return counts.select("leaf", "HomePlanet", "n", leaf_rows.alias("leaf_rows"), gini.alias("gini"))


def holdout_accuracy(spark: SparkSession, data_dir: str, model: str = "forest", num_trees: int = DEFAULT_TREES,
                     max_iter: int = 120, seed: int = 11) -> DataFrame:
    """Accuracy on a random tenth of distinct labelled passengers after fitting on the other nine tenths."""
    if model == "forest":
        train_x, _, features = forest_tables(spark, data_dir)
        categorical = None
    else:
        train_x, _, features, categorical = boosting_tables(spark, data_dir)
    vec = assemble(train_x, features, LABEL, keep=[KEY], categorical=categorical)
    data = training_input(vec.withColumn("_u", hashed_unit(F.col(KEY), seed)))
    known, held = data.where(F.col("_u") >= 0.1), data.where(F.col("_u") < 0.1)
    if model == "forest":
        chance = with_forest_probability(forests(num_trees, known), held, "_p")
        held = chance.withColumn("prediction", (F.col("_p") > 0.5).cast("double"))
    else:
        held = boosting(max_iter=max_iter).fit(known).transform(held)
    result = accuracy(held).join(
        F.broadcast(held.agg(F.avg("label").alias("_pos"))), how="inner"
    ).select("rows", "accuracy", F.greatest(F.col("_pos"), 1 - F.col("_pos")).alias("majority_share"))
    return result


def forest_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of the forest: accuracy on a seeded tenth of labelled passengers, and the majority share."""
    return holdout_accuracy(spark, data_dir, "forest")


def boosting_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of the booster: accuracy on a seeded tenth of labelled passengers, and the majority share."""
    return holdout_accuracy(spark, data_dir, "boosting")
