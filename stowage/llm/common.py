"""Shared helpers: whole texts in Arrow batches, joins that stay splittable on hot keys, tokenizer files."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import stowage

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"\x20\x09-\x0D"
#: Rows handled at once inside a task; a task's memory follows this many texts, not its whole partition.
ROWS_AT_ONCE = 512
#: Different keys that a task counts before it hands them over.
COUNTS_AT_ONCE = 500_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_of(name: str) -> Column:
    """A text column where a missing text counts as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def workers_find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the place where this process found it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(stowage.__file__)))


def fields_of(spark: SparkSession, schema: str) -> tuple[StructType, pa.Schema]:
    """A schema for Spark and for Arrow; workers that produce it will find this package."""
    workers_find_package(spark)
    fields = StructType.fromDDL(schema)
    return fields, to_arrow_schema(fields)


def map_texts(
    docs: DataFrame, columns: list[Column], work: Callable[[list[list]], list[list]], schema: str
) -> DataFrame:
    """Apply ``work`` to blocks of rows inside the tasks that read them; no shuffle.

    ``work`` gets one list per column, with texts as UTF-8 bytes where the column
    was cast to binary, and returns one list per field of ``schema``.
    """
    fields, arrow = fields_of(docs.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                out = work([c.to_pylist() for c in part.columns])
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(out, arrow)], schema=arrow)

    return docs.select(*columns).mapInArrow(run, fields)


def count_in_tasks(
    docs: DataFrame,
    columns: list[Column],
    tally: Callable[[list[list], Counter], None],
    schema: str,
    rows_at_once: int = ROWS_AT_ONCE,
) -> DataFrame:
    """Count things per task before anything is shuffled; the caller sums the counts of all tasks.

    ``tally`` adds a block of rows to a counter whose keys are tuples of all fields of
    ``schema`` but the last, the count. A task hands its counter over whenever it is full.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                tally([c.to_pylist() for c in batch.slice(start, rows_at_once).columns], counts)
                if len(counts) > COUNTS_AT_ONCE:
                    yield from handed_over(counts)
        yield from handed_over(counts)

    def handed_over(counts: Counter) -> Iterator[pa.RecordBatch]:
        keys, numbers = list(counts), list(counts.values())
        counts.clear()
        for i in range(0, len(keys), 50_000):
            values = [*zip(*keys[i : i + 50_000]), numbers[i : i + 50_000]]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, arrow)], schema=arrow)

    fields, arrow = fields_of(docs.sparkSession, schema)
    return docs.select(*columns).mapInArrow(run, fields)


def attach(rows: DataFrame, facts: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join one row of ``facts`` per key to ``rows``, where one key may hold a large share of the rows.

    ``facts`` mostly comes from an aggregation by ``key``. Joining on a hash of the
    key as well makes both sides shuffle for the join itself, and only then can
    adaptive execution split the partition of a hot key.
    """
    part = "__part_of_key"
    left, right = (df.withColumn(part, F.xxhash64(key)) for df in (rows, facts))
    return left.join(right, [part, key], how).drop(part)
