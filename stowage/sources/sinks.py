"""Writers: tables, prediction files and the ingestion outputs.

No writer replaces or extends what is there: a path that exists is an error, and
jobs write each run to a folder of its own (``new_folder``). So a job that is
stopped and run again never duplicates rows, and no earlier result is lost.
"""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.session import cut_lineage, ensure_checkpoint_dir
from stowage.sources.csv_lines import first_valid, parsed_lines, rejected


def new_folder(parent: str, name: str) -> str:
    """A path under ``parent`` that no other run uses; the names of one job sort by time."""
    return os.path.join(parent, f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table to a new path."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as compressed columns to a new folder of the session's checkpoint folder, and read from there.

    Like ``cut_lineage``, for wide tables of which later steps read a few columns each. Row order and partitions are not kept.
    """
    path = new_folder(ensure_checkpoint_dir(df.sparkSession), "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_predictions_csv(predictions: DataFrame, path: str, key: str = "PassengerId",
                          label: str = "Transported", single_file: bool = False) -> None:
    """Write key and predicted label as a headed CSV, the label written True/False.

    Output is one file per partition unless ``single_file`` is set, which
    funnels the (two-column) result through one task.
    """
    out = predictions.select(
        key, F.when(F.col(label), F.lit("True")).when(~F.col(label), F.lit("False")).alias(label)
    )
    if single_file:
        out = out.coalesce(1)
    out.write.option("header", True).csv(path)


def write_ingested(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Write labelled passengers, unlabelled passengers and quarantined lines to a new folder in ``out_dir``.

    Lines are parsed once for all three tables. Returns the path of each table.
    """
    parsed = cut_lineage(parsed_lines(lines))
    rows = cut_lineage(first_valid(parsed))
    out_dir = new_folder(out_dir, "ingested")
    paths = {
        "labelled": os.path.join(out_dir, "passengers_labelled"),
        "unlabelled": os.path.join(out_dir, "passengers_unlabelled"),
        "quarantine": os.path.join(out_dir, "quarantined_lines"),
    }
    write_table(rows.where(F.col("labelled")).drop("labelled"), paths["labelled"])
    write_table(rows.where(~F.col("labelled")).drop("labelled", "Transported"), paths["unlabelled"])
    write_table(rejected(parsed), paths["quarantine"])
    return paths
