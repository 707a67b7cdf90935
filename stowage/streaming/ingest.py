"""Incremental ingestion of raw export lines with Structured Streaming.

New Parquet files of raw lines ``(line_id, source_file, line_no, line)`` are
picked up as they land in a folder. Each micro-batch:

1. adds its lines to a staged line table (an anti join on ``line_id`` skips
   lines already staged, so replaying a batch after a stop adds nothing),
2. re-parses every source file the batch touched, from all of its staged
   lines (a file's header may have arrived in an earlier batch),
3. adds the outcome to the parsed-line table as those files' newest version.
   Readers take the newest version of each file, so the output is a pure
   function of the staged lines. Nothing is ever deleted; older versions may be
   removed by whoever owns the folder.

``ingested_passengers`` then reduces the parsed lines to one row per passenger
and ``quarantined_lines`` lists the rejects, exactly as the batch ingestion
does. The streaming checkpoint plus the idempotent batch function give
exactly-once results across restarts.
"""

from __future__ import annotations

import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowage.sources.csv_lines import LINE_SCHEMA, first_valid, parsed_lines, rejected

STAGED = "staged_lines"
PARSED = "parsed_lines"


def _paths(out_dir: str) -> tuple[str, str]:
    return os.path.join(out_dir, STAGED), os.path.join(out_dir, PARSED)


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def process_batch(batch: DataFrame, out_dir: str) -> None:
    """Stage a batch of raw lines and re-parse the files it touched (idempotent)."""
    spark = batch.sparkSession
    staged_path, parsed_path = _paths(out_dir)
    batch = batch.dropDuplicates(["line_id"])
    touched = batch.select("source_file").distinct()
    staged = _read_if_present(spark, staged_path)
    if staged is not None:  # only lines of the same files can have been staged before
        known = staged.join(touched, "source_file", "left_semi").select("line_id")
        batch = batch.join(known, "line_id", "left_anti")
    batch.write.mode("append").partitionBy("source_file").parquet(staged_path)
    lines = spark.read.parquet(staged_path).join(touched, "source_file", "left_semi")
    parsed = parsed_lines(lines.select(*LINE_SCHEMA.fieldNames()))
    version = F.lit(f"v{time.time_ns():020d}")
    parsed.withColumn("version", version).write.mode("append").partitionBy("source_file", "version").parquet(parsed_path)


def _parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Parsed lines in the newest version of each file."""
    parsed = spark.read.parquet(_paths(out_dir)[1])
    newest = parsed.groupBy("source_file").agg(F.max("version").alias("version"))
    return parsed.join(newest, ["source_file", "version"], "left_semi").drop("version")


def start_ingestion(spark: SparkSession, lines_dir: str, out_dir: str, checkpoint_location: str,
                    available_now: bool = True, max_files: int = 100) -> StreamingQuery:
    """Start the incremental ingestion of raw line files arriving in ``lines_dir``."""
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(lines_dir)
    writer = stream.writeStream.foreachBatch(lambda df, _: process_batch(df, out_dir)).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_passengers(spark: SparkSession, out_dir: str) -> DataFrame:
    """One typed row per passenger from the parsed lines (earliest valid line wins)."""
    return first_valid(_parsed(spark, out_dir))


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines with their reason."""
    return rejected(_parsed(spark, out_dir))
