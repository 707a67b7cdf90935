"""Ingestion jobs over raw exported CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.session import output_dir
from stowage.sources.csv_lines import LINE_SCHEMA, quarantine, reconcile
from stowage.sources.manifest import CSV_LINES, read_table
from stowage.sources.sinks import write_ingested


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES, LINE_SCHEMA)


def ingest_passenger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, validated passenger row per distinct passenger found in the raw export lines.

    Labelled passengers, unlabelled passengers and rejected lines are written to a new
    folder of the session's output folder; the result reads the first two.
    """
    paths = write_ingested(_lines(spark, data_dir), output_dir(spark))
    labelled = spark.read.parquet(paths["labelled"]).withColumn("labelled", F.lit(True))
    unlabelled = spark.read.parquet(paths["unlabelled"]).withColumn("labelled", F.lit(False))
    return labelled.unionByName(unlabelled, allowMissingColumns=True)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw export line rejected by ingestion, with the reason."""
    return quarantine(_lines(spark, data_dir))


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every line of every export file."""
    return reconcile(_lines(spark, data_dir))
