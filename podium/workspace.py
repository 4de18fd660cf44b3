"""Where jobs keep the zones, checkpoints and sinks they write.

Jobs that must write (zones, streaming checkpoints, quarantine tables) take an explicit folder.
When none is given they use a fresh sub-folder of the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage every executor can reach.
No machine-local temporary folder is ever chosen here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when the cluster names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder to write to: set spark.checkpoint.dir or pass a folder explicitly"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/podium/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and continue from the copy.

    Iterative jobs call this so that their plans do not grow with every round and a lost
    executor does not force a recompute from the first round. Unlike ``Dataset.checkpoint``
    (which evaluates the plan once to count it and again to save it), the table is written
    by one job, in columnar form.
    """
    spark = df.sparkSession
    path = folder or new_run_folder(spark, "lineage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
