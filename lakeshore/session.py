"""Session defaults and the shared work folder.

Jobs that write intermediate tables, topics or streaming checkpoints put them
under the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
must point at shared storage (HDFS, S3A, ABFS ...); it is read from the
session, never guessed.  Only a local-mode session without the setting gets a
fresh private folder, which is what tests and one-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job expects: UTC wall clock, adaptive execution with skew
#: splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "lakeshore", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, topics and checkpoints.

    Reads ``spark.checkpoint.dir``, then the context's checkpoint folder.  A
    local-mode session with neither gets a new private folder; any other
    session without it is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="lakeshore-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cluster_parallelism(spark: SparkSession) -> int:
    """The number of tasks the cluster runs at once (the context's default
    parallelism); sessions without a context fall back to the shuffle
    partition setting."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one streaming run: its topics, sinks and checkpoints."""
    return f"{shared_dir(spark)}/lakeshore/runs/{job}-{uuid.uuid4().hex[:12]}"


def lake_dir(spark: SparkSession, dataset: str) -> str:
    """The stable lake root for one input dataset, so reruns overwrite."""
    return f"{shared_dir(spark)}/lakeshore/lake/{dataset}"
