"""Scoring of passengers as they arrive, with a stored model.

A prediction needs nothing but the passenger's own row: the values that fill gaps, the
category codes and the trees are all fitted on the labelled manifest and stored together
as one ML pipeline. Batches, their order and other arrivals therefore change nothing.

The stream keeps no state. Each micro-batch adds its predictions to a file sink that
records finished batches, so a restart neither loses nor repeats one. Passengers who
arrive more than once are reduced to one row when the result is read, however far apart
the copies came.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowage.operators.models import boosting, probability_of_one, training_input
from stowage.plans.derive import deck, position, side, total_spend
from stowage.sources.manifest import KEY, LABEL, SPEND, UNLABELLED_SCHEMA, clean_nan

NUMBERS = ["Age", *SPEND, "TotalExp", "GroupPos"]
CATEGORIES = ["HomePlanet", "Destination", "CryoSleep", "VIP", "Deck", "Side"]


def row_features(passengers: DataFrame) -> DataFrame:
    """Model inputs that follow from a passenger's row alone: logged bills and total, age, position, categories as text.

    Missing values stay NULL, except that a sleeper's missing bills are 0.
    """
    p = clean_nan(passengers)
    p = p.withColumns({c: F.coalesce(F.col(c), F.when(F.col("CryoSleep"), 0.0)) for c in SPEND})
    categories = {"Deck": deck(), "Side": side()}
    return p.select(
        *[c for c in (KEY, LABEL) if c in p.columns], F.col("Age"), *[F.log1p(c).alias(c) for c in SPEND],
        F.log1p(total_spend()).alias("TotalExp"), position().cast("double").alias("GroupPos"),
        *[categories.get(c, F.col(c)).cast("string").alias(c) for c in CATEGORIES],
    )


def fit_scorer(labelled: DataFrame, max_iter: int = 60) -> PipelineModel:
    """Fit fill values (medians), category codes and boosted trees on labelled passengers.

    A missing category and one that training never saw share a code of their own. A number
    that no labelled passenger has is left out.
    """
    data = training_input(row_features(labelled.where(F.col(LABEL).isNotNull())).withColumn("label", F.col(LABEL).cast("double")))
    known = data.agg(*[F.count(c).alias(c) for c in [*NUMBERS, *CATEGORIES]]).first()
    numbers, categories = ([c for c in cols if known[c]] for cols in (NUMBERS, CATEGORIES))
    filled, coded = [f"{c}_filled" for c in numbers], [f"{c}_code" for c in categories]
    return Pipeline(stages=[
        Imputer(strategy="median", inputCols=numbers, outputCols=filled),
        StringIndexer(inputCols=categories, outputCols=coded, handleInvalid="keep", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=[*filled, *coded], outputCol="features"),
        boosting(max_iter=max_iter),
    ]).fit(data)


def score(model: PipelineModel, passengers: DataFrame) -> DataFrame:
    """(PassengerId, Transported, probability) for each row given, batch or stream."""
    scored = model.transform(row_features(passengers.drop(LABEL)))
    return scored.select(KEY, (F.col("prediction") == 1.0).alias(LABEL), probability_of_one().alias("probability"))


def start_scoring(spark: SparkSession, arrivals: str, model_path: str, out_path: str, checkpoint_location: str,
                  available_now: bool = True, max_files: int = 100) -> StreamingQuery:
    """Score Parquet files as they land under the path or pattern ``arrivals``, with the model stored at ``model_path``.

    Start it again with the same ``out_path`` and ``checkpoint_location`` to go on after a stop.
    """
    stream = spark.readStream.schema(UNLABELLED_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(arrivals)
    writer = score(PipelineModel.load(model_path), stream).writeStream.format("parquet").option("path", out_path)
    writer = writer.option("checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def scored_passengers(spark: SparkSession, out_path: str) -> DataFrame:
    """One prediction per passenger scored so far; of copies that differ, the one with the highest probability counts."""
    schema = f"{KEY} string, {LABEL} boolean, probability double"
    return spark.read.schema(schema).parquet(out_path).groupBy(KEY).agg(F.max_by(LABEL, "probability").alias(LABEL))
