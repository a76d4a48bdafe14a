"""Where jobs keep durable intermediate and result folders.

Jobs cut lineage with reliable checkpoints and save answers under the shared
folder that the cluster names in ``spark.checkpoint.dir``.  The setting is read
from the session; only a local session without one gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RESULTS_FOLDER = "chartwise-results"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and results.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local session
    without it (a laptop or a unit test) gets a fresh folder of its own; on a
    cluster a missing setting is an error, since a machine-local folder would
    not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="chartwise-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable ``DataFrame.checkpoint()`` has a folder to write to."""
    shared_dir(spark)


def result_path(spark: SparkSession, name: str) -> str:
    """Default folder for the saved answer of job ``name``."""
    return f"{shared_dir(spark)}/{RESULTS_FOLDER}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder that does not exist yet, for sinks that refuse to overwrite."""
    return f"{result_path(spark, name)}/run-{uuid.uuid4().hex}"
