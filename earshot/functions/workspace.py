"""Where jobs write their own tables.

Jobs that write (imports, repairs, exports, streams) put their output under
the shared folder the cluster names in `spark.checkpoint.dir`, in a fresh
sub-folder per run. On a local master with no such setting, a temporary
folder is taken and registered as the checkpoint folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder path for one run of job `name`."""
    return f"{checkpoint_root(spark)}/earshot/{name}-{uuid.uuid4().hex}"


def reuse(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage, for results read by several branches.

    Uses a reliable checkpoint in the shared checkpoint folder, so a lost
    executor does not force recomputing the input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
