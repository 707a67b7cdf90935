"""Model operators: feature vectors, tree ensembles, folds, out-of-bag scoring, best split.

Training data stays distributed: split histograms are built on executors
and only the fitted trees reach the driver program. Row assignment to folds
and bootstrap bags is a pure function of the key (a seeded hash), so it is
the same on every run and every partitioning and survives task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.operators.boosting import Boosting, categorical_slots
from stowage.operators.ordering import with_global_position
from stowage.session import cut_lineage


#: Trees that one fit grows at the same time.
TREES_TOGETHER = 50


def feature_metadata(features: Sequence[str], categorical: Mapping[str, int]) -> dict:
    """ML attribute metadata of a feature vector: slots in ``categorical`` are nominal with that many levels.

    MLlib's trees read this metadata and split a nominal slot on sets of
    levels instead of thresholds; its values must be codes 0 .. levels - 1.
    """
    numeric = [{"idx": i, "name": n} for i, n in enumerate(features) if n not in categorical]
    nominal = [{"idx": i, "name": n, "type": "nominal", "num_vals": int(categorical[n])}
               for i, n in enumerate(features) if n in categorical]
    attrs = {}
    if numeric:
        attrs["numeric"] = numeric
    if nominal:
        attrs["nominal"] = nominal
    return {"ml_attr": {"attrs": attrs, "num_attrs": len(features)}}


def assemble(df: DataFrame, features: Sequence[str], label: str | None = None, keep: Sequence[str] = (),
             categorical: Mapping[str, int] | None = None) -> DataFrame:
    """One ``features`` vector of numbers and vectors (and a double ``label``); every input must be non-NULL.

    ``categorical`` maps coded columns to their level counts; those slots are
    marked nominal in the vector's metadata (see ``feature_metadata``).
    """
    vectors = {f.name for f in df.schema.fields if isinstance(f.dataType, VectorUDT)}
    cast = df.select(*keep, *[F.col(c) if c in vectors else F.col(c).cast("double").alias(c) for c in features],
                     *([F.col(label).cast("double").alias("label")] if label else []))
    vec = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(cast)
    features_col = F.col("features")
    if categorical:
        features_col = features_col.alias("features", metadata=feature_metadata(features, categorical))
    return vec.select(*keep, features_col, *(["label"] if label else []))


def training_input(df: DataFrame) -> DataFrame:
    """Materialize model input spread over at least one partition per core of the cluster.

    A small cleaned table arrives coalesced into few partitions, which would
    leave all but one core idle during a fit. The rows are spread round-robin
    over the larger of the core count and the shuffle-partition setting (which
    a cluster sizes for its data). They are then cut from their lineage (see
    ``stowage.session.cut_lineage``) so that the fit's many passes read
    stored rows instead of re-running the cleaning.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    target = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return cut_lineage(df.repartition(target))


def forest(num_trees: int, seed: int = 123, max_depth: int = 9, impurity: str = "entropy",
           feature_subset: str = "sqrt", weight_col: str | None = None, bootstrap: bool = True,
           max_bins: int = 255) -> RandomForestClassifier:
    """A random forest estimator with the manifest model's settings.

    Node ids are cached between levels and up to 1 GiB of split statistics is
    gathered per pass, so deep trees need fewer passes over the data.
    """
    rf = RandomForestClassifier(numTrees=num_trees, seed=seed, maxDepth=max_depth, impurity=impurity,
                                featureSubsetStrategy=feature_subset, bootstrap=bootstrap, maxBins=max_bins,
                                labelCol="label", featuresCol="features", cacheNodeIds=True,
                                maxMemoryInMB=1024)
    if weight_col:
        rf = rf.setWeightCol(weight_col)
    return rf


def boosting(max_iter: int = 120, step_size: float = 0.075, max_depth: int = 4, min_instances: int = 6,
             seed: int = 123, max_bins: int = 255) -> Boosting:
    """Gradient-boosted trees for log loss with the manifest model's settings (depth 4 = at most 16 leaves)."""
    return Boosting(max_iter=max_iter, step_size=step_size, max_depth=max_depth, min_instances=min_instances,
                    seed=seed, max_bins=max_bins)


def forests(num_trees: int, data: DataFrame, seed: int = 123, trees_each: int = TREES_TOGETHER) -> list:
    """A forest of ``num_trees`` as several smaller ones with seeds of their own, fitted side by side.

    Trees are independent, and a fit of fewer needs less memory for split statistics at once.
    """
    sizes = [min(trees_each, num_trees - done) for done in range(0, num_trees, trees_each)]
    return fit_in_parallel([lambda n=n, k=k: forest(n, seed=seed + k).fit(data) for k, n in enumerate(sizes)])


def with_forest_probability(models: Sequence, df: DataFrame, out: str) -> DataFrame:
    """Add the mean probability of class 1 over all trees of several forests."""
    trees = sum(m.getNumTrees for m in models)
    for k, model in enumerate(models):
        one = probability_of_one() * model.getNumTrees / trees
        df = model.transform(df).withColumn(out, one if k == 0 else F.col(out) + one).drop("rawPrediction", "probability", "prediction")
    return df


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows and accuracy."""
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    )


def hashed_unit(key: Column, *salt: Column | int | str) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the key (and salt)."""
    parts = [key, *[s if isinstance(s, Column) else F.lit(s) for s in salt]]
    h = F.xxhash64(*parts)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def poisson_one(u: Column) -> Column:
    """Inverse CDF of Poisson(1) at ``u``: how often a row is drawn into one bootstrap sample.

    The table goes on until its sum no longer grows in double precision.
    """
    cdf = 0.0
    expr = None
    p = math.exp(-1.0)
    k = 0
    while cdf + p > cdf:
        cdf += p
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
        k += 1
        p = p / k
    return expr.otherwise(F.lit(k)).cast("double")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 10, seed: int = 7) -> DataFrame:
    """(key, fold) with fold in 1..k; each class spread round-robin over the folds in hashed order.

    Rows are globally ordered by (label, hash of key) without a single-task
    window, and the fold is the position modulo k, so within each class fold
    sizes differ by at most one and the classes' remainders rotate across folds.
    """
    ordered = df.select(key, label, F.xxhash64(F.col(key), F.lit(seed)).alias("_h"))
    ranked = with_global_position(ordered, [label, "_h", key], out="_pos")
    return ranked.select(key, (F.pmod(F.col("_pos") - 1, F.lit(k)) + 1).cast("int").alias("fold"))


def fit_in_parallel(jobs, workers: int = 4):
    """Run independent fits concurrently; Spark schedules their jobs side by side on the cluster."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda job: job(), jobs))


def probability_of_one(col: str = "probability") -> Column:
    """The predicted probability of class 1 from MLlib's probability vector."""
    return vector_to_array(F.col(col))[1]


def best_split(counts: DataFrame, value: str, n: str, positives: str) -> DataFrame:
    """Threshold with the lowest weighted base-2 entropy over (value, n, positives) counts.

    ``counts`` has one row per distinct value; candidates are midpoints of
    consecutive values; ties go to the lowest threshold. The running sums run
    over the distinct values only.
    """
    order = Window.orderBy(value)
    running = counts.select(
        value,
        F.sum(n).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_nl"),
        F.sum(positives).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_pl"),
        F.lead(value).over(order).alias("_next"),
        F.sum(n).over(Window.partitionBy()).alias("_n"),
        F.sum(positives).over(Window.partitionBy()).alias("_p"),
    ).where(F.col("_next").isNotNull())

    def entropy(pos: Column, tot: Column) -> Column:
        p = pos / tot
        q = 1 - p
        term_p = F.when(p > 0, -p * F.log2(p)).otherwise(0.0)
        term_q = F.when(q > 0, -q * F.log2(q)).otherwise(0.0)
        return term_p + term_q

    nl, pl = F.col("_nl"), F.col("_pl")
    nr, pr = F.col("_n") - nl, F.col("_p") - pl
    scored = running.select(
        ((F.col(value) + F.col("_next")) / 2).alias("threshold"),
        nl.cast("bigint").alias("n_left"),
        nr.cast("bigint").alias("n_right"),
        (pl / nl).alias("share_left"),
        (pr / nr).alias("share_right"),
        ((nl * entropy(pl, nl) + nr * entropy(pr, nr)) / F.col("_n")).alias("cost"),
    )
    return scored.orderBy("cost", "threshold").limit(1)
