"""Session settings and the shared work folder.

Jobs that must cut lineage or keep streaming state write under the folder
the cluster names as its checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``).  The library never invents a
machine-local folder: on a cluster that folder must be shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE coalesces the many small shuffle
# partitions of the per-partition summaries and splits skewed join sides.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to a live session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and intermediate tables.

    Read from the session (``SparkContext`` checkpoint folder, else the
    ``spark.checkpoint.dir`` setting).  Only a local-mode session with
    neither gets a fresh scratch folder of its own; on a cluster the
    setting is required, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint folder is configured: set spark.checkpoint.dir "
                "(or call SparkContext.setCheckpointDir) to shared storage.")
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tidemark-{purpose}-{uuid.uuid4().hex[:12]}"


def store(df, purpose: str):
    """``df`` written once as a table under the checkpoint root, and read back.

    Unlike a plan that is run again, every reader sees the same rows with the
    same generated values, however the input's files are cut at that time.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df):
    """Materialize ``df`` in the checkpoint folder and cut its lineage.

    Used where a plan reads one intermediate result several times (a
    self-join, a carry table, a guard): the branches then read the stored
    rows instead of recomputing the scan and decode, and a lost executor
    costs a re-read, not a recomputation from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
