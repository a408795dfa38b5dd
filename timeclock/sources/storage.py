"""Where jobs that write files put them.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``),
so every executor can reach it and a lost executor loses nothing.  Each run
takes a fresh sub-folder; nothing is ever deleted here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    On a cluster the setting is required.  In local mode, where driver and
    executors share one machine, a session without one gets a fresh folder
    of its own, set as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="timeclock-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder configured: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/timeclock/{name}/run-{uuid.uuid4().hex}"
