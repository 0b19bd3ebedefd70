"""Spark session settings and shared storage locations.

The settings lean on adaptive query execution: it coalesces small shuffle
partitions, converts a join to a broadcast only after measuring the smaller
side at run time, and splits a skewed join partition (one applicant can own a
large share of all payment rows) into several tasks.

Jobs that must write intermediate or published data use the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local temporary
folder, so the data survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a cluster build. Shuffle partitions start high and are
# coalesced at run time; skewed partitions above 4x the median are split.
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    INITIAL_PARTITIONS: "4096",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def create_session(
    app_name: str = "lendscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        del settings[INITIAL_PARTITIONS]
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # Spark keeps checkpoints in a per-application subfolder; use its parent.
            return current.rstrip("/").rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write data need a shared folder for it"
            )
        # A single-machine session has no shared storage to name; use a fresh local folder.
        root = tempfile.mkdtemp(prefix="lendscope-")
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lendscope/{name}-{uuid.uuid4().hex[:12]}"
