"""Session helpers: a local session for tests and tools, and lineage cuts.

Library operators never change session settings. Only ``local_session`` (used
by tests and command-line runs) configures a session, and ``checkpoint_dir``
falls back to a scratch folder only when the cluster names none.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "spark.stowage.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "stowage") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is; a cluster session without one is an error, because a folder on one
    machine's disk would not survive the loss of that machine. Only a local
    session (tests, a laptop) gets a scratch folder when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder: lineage cuts are written there")
    scratch = tempfile.mkdtemp(prefix="stowage-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession) -> str:
    """Folder under which jobs write their results: ``spark.stowage.output.dir``, or else the checkpoint folder."""
    return spark.conf.get(OUTPUT_SETTING, None) or ensure_checkpoint_dir(spark)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the session's checkpoint folder and return a DataFrame reading it.

    Used where a plan would otherwise recompute a long, multi-branch lineage;
    the result survives executor loss because it lives in shared storage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
