"""Incremental ingestion gives the batch ingestion's result, and a restart or a replayed batch adds nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from stowage.plans.ingest import _lines, ingest_passenger_files, quarantine_bad_lines
from stowage.streaming.ingest import ingested_passengers, process_batch, quarantined_lines, start_ingestion


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_matches_batch_and_is_idempotent(spark, sf001):
    work = tempfile.mkdtemp(prefix="stowage-stream-")
    incoming, out, ckpt = (os.path.join(work, d) for d in ("incoming", "out", "ckpt"))
    lines = _lines(spark, sf001)
    # Split every file across two drops, so headers and data lines arrive in different batches.
    first = lines.where(F.col("line_no") <= 700)
    second = lines.where(F.col("line_no") > 700)
    first.coalesce(1).write.parquet(os.path.join(incoming, "drop1"))
    q = start_ingestion(spark, os.path.join(incoming, "drop*"), out, ckpt, max_files=1)
    q.awaitTermination()
    second.coalesce(1).write.parquet(os.path.join(incoming, "drop2"))
    q = start_ingestion(spark, os.path.join(incoming, "drop*"), out, ckpt, max_files=1)
    q.awaitTermination()
    expected_rows = _rows(ingest_passenger_files(spark, sf001))
    expected_bad = _rows(quarantine_bad_lines(spark, sf001))
    assert _rows(ingested_passengers(spark, out)) == expected_rows
    assert _rows(quarantined_lines(spark, out)) == expected_bad
    # Restart with nothing new, then replay an old batch by hand: nothing changes.
    start_ingestion(spark, os.path.join(incoming, "drop*"), out, ckpt).awaitTermination()
    process_batch(first, out)
    assert _rows(ingested_passengers(spark, out)) == expected_rows
    assert _rows(quarantined_lines(spark, out)) == expected_bad
