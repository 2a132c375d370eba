"""Session construction and the shared working folder for checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "casegrid",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect.

    Adaptive execution is on so that shuffle partition counts, join
    strategies and skewed partitions are re-planned at run time. The UI is
    off because batch jobs do not need it.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job stores.

    It is the folder named by ``spark.checkpoint.dir`` (or one already given
    to ``SparkContext.setCheckpointDir``). On a cluster it must be storage
    every executor can reach; only a local-mode session without either gets
    a fresh folder of its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="casegrid-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), purpose, uuid.uuid4().hex)
