"""Spark session settings and the shared storage folder of a job.

``build_session`` is for command-line runs and tests; a job handed an existing
session uses it as it is. Written tables live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the plans this library builds.
RECOMMENDED_CONF = {
    # runtime re-planning: coalesce small shuffles, split skewed join partitions
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # errors instead of silent NULLs on overflow and bad casts
    "spark.sql.ansi.enabled": "true",
    # zoneless timestamps; dates never shift with the session zone
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # checkpoint files of this run are removed by Spark once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app: str = "ledgerline",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    **conf,
) -> SparkSession:
    """A session with the recommended settings; ``checkpoint_dir`` only if the cluster names none."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir is not None:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    # an existing session keeps its start-up settings; the modifiable ones are applied here
    for key, value in settings.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    In local mode without one, a fresh temporary folder is used (and made the
    checkpoint folder); on a cluster a missing setting is an error, since a
    machine-local folder is not visible to other executors.
    """
    root = _configured_root(spark)
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is configured."""
    root = _configured_root(spark)
    if root:
        return root
    # spark.checkpoint.dir is fixed at start-up; the context setting is what checkpoint() uses
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    root = shared_root(spark)
    return os.path.join(root.rstrip("/"), f"ledgerline-{name}-{uuid.uuid4().hex[:12]}")
