"""Exported tables and the Parquet zones (bronze, silver, gold) built from them."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def stream_path(folder: str, name: str) -> str:
    """Path of a table for a file stream: a pattern that finds one file or a folder of parts."""
    return table_path(folder, name)[:-1] + "[t]"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported table. Filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, None if nothing has been written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:") :] if p.startswith("file:") else p

    return norm(a) == norm(b)


def write_zone(df: DataFrame, path: str, source: str | None = None) -> DataFrame:
    """Replace the zone at ``path`` with ``df`` as Parquet and return the zone read back.

    Refuses to overwrite the zone it reads from: an overwrite clears the target before the
    read finishes, which would destroy the source. The number of rows is logged as a load metric; the job
    that writes them counts them on the way.
    """
    if source is not None and _same_path(source, path):
        raise ValueError(f"refusing to overwrite the source zone {path}")
    loaded = Observation()
    df.observe(loaded, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    log.info("wrote %s rows to %s", loaded.get.get("rows"), path)
    return df.sparkSession.read.parquet(path)
