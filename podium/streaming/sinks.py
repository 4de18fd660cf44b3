"""Micro-batch sinks for ``foreachBatch`` and the fan-out that drives them.

Every sink is idempotent per epoch: a micro-batch replayed after a failure replaces what its
first attempt wrote instead of adding to it.

* ``EpochTable``   Parquet table partitioned by ``epoch_id``; writing an epoch overwrites
                   only that partition (dynamic partition overwrite).
* ``TopicSink``    statistics rows as JSON messages tagged with ``epoch_id``, to Kafka or to an
                   epoch-partitioned message folder.
* ``JdbcTable``    database table written in parallel, each epoch made visible by one commit row.
* ``Publication``  several sinks as one: an epoch shows in all of them or in none.
* ``UpsertTable``  current table keyed by group columns: each epoch's rows replace the rows of
                   the same groups, in the hash buckets they fall in.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.functions.codec import encode_row
from podium.sources.buckets import BucketedTable
from podium.sources.tables import read_if_written

Sink = Callable[[DataFrame, int], None]


def fan_out(*sinks: Sink, skip_empty: bool = True) -> Sink:
    """One ``foreachBatch`` function writing each micro-batch to every sink, in order.

    The batch is persisted once so the sinks do not recompute it; empty batches write nothing.
    Sinks run one after the other without a shared transaction, so delivery is at least once
    across sinks; each sink replaces a replayed epoch.
    """

    def run(df: DataFrame, epoch_id: int) -> None:
        df = df.persist()
        try:
            if skip_empty and df.isEmpty():
                return
            for sink in sinks:
                sink(df, epoch_id)
        finally:
            df.unpersist()

    return run


class Publication:
    """Several sinks whose readers see an epoch in all of them or in none.

    After the last sink has an epoch, its number is added to the list at ``path``; readers take listed
    epochs only. A job that fails between two sinks repeats the epoch when it restarts.
    """

    def __init__(self, path: str, *sinks: Sink):
        self.path = path
        self.sinks = sinks

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        for sink in self.sinks:
            sink(df, epoch_id)
        _with_epoch(df.sparkSession.range(1), epoch_id).select("epoch_id").coalesce(1).write.mode("append").parquet(self.path)

    def latest(self, spark: SparkSession) -> int | None:
        """The newest epoch that all sinks hold, None before the first."""
        listed = read_if_written(spark, self.path)
        return None if listed is None else listed.agg(F.max("epoch_id")).first()[0]


def _with_epoch(df: DataFrame, epoch_id: int) -> DataFrame:
    return df.withColumn("epoch_id", F.lit(int(epoch_id)).cast("long"))


class EpochTable:
    """Parquet table of micro-batch rows, one partition per epoch."""

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.transform = transform

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        out = self.transform(df) if self.transform else df
        (
            _with_epoch(out, epoch_id)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch_id")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """All rows written so far, with their ``epoch_id``.

        ``schema``, that of the rows, allows reading a table that has got none yet.
        """
        rows = read_if_written(spark, self.path) if schema else spark.read.parquet(self.path)
        return rows if rows is not None else spark.createDataFrame([], schema).withColumn("epoch_id", F.lit(None).cast("long"))

    def latest(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Rows of the greatest epoch (the last complete snapshot), without ``epoch_id``."""
        rows = self.read(spark, schema)
        last = rows.agg(F.max("epoch_id")).first()[0]  # read from the partition names alone
        return rows.filter(F.col("epoch_id") == F.lit(last)).drop("epoch_id")


class TopicSink:
    """Each row as one JSON message (null fields left out) with the batch's ``epoch_id``."""

    def __init__(self, target: str | None = None, fmt: str = "parquet", options: Mapping[str, str] | None = None):
        self.target = target
        self.fmt = fmt
        self.options = dict(options or {})

    def messages(self, df: DataFrame, epoch_id: int) -> DataFrame:
        return _with_epoch(df, epoch_id).select(encode_row().alias("value"))

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        msgs = self.messages(df, epoch_id)
        if self.fmt == "kafka":
            msgs.write.format("kafka").options(**self.options).save()
            return
        EpochTable(self.target)(msgs, epoch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Messages written to a message folder (``value`` only)."""
        return spark.read.parquet(self.target).select("value")


class JdbcTable:
    """Each epoch's rows in a database table, written by many tasks and made visible by one commit.

    Connection settings (url, dbtable, user, password, driver) come from the caller. Every write adds its
    rows under an ``attempt`` number of its own; one row in the table ``<dbtable>_COMMITS``, written
    last, makes them count. Readers take the last committed attempt of each epoch, so a replayed epoch
    replaces its rows and half-written ones never show.

    Epochs count from 0 for each checkpoint. ``run_id`` tells checkpoints apart; by default it comes from the
    streaming query's id, which a checkpoint keeps over restarts.
    """

    def __init__(self, options: Mapping[str, str], run_id: int | None = None):
        self.options = dict(options)
        self.run_id = run_id

    def _run_id(self, spark: SparkSession) -> int:
        if self.run_id is None:
            query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            return uuid.UUID(query).int >> 65 if query else 0
        return self.run_id

    def _commits(self) -> dict[str, str]:
        kept = {k: v for k, v in self.options.items() if k != "createTableColumnTypes"}
        return kept | {"dbtable": f"{self.options['dbtable']}_COMMITS"}

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        marks = {"run_id": self._run_id(spark), "attempt": time.time_ns()}
        rows = _with_epoch(df, epoch_id).withColumns({k: F.lit(v).cast("long") for k, v in marks.items()})
        rows.write.format("jdbc").options(**self.options).mode("append").save()
        commit = spark.range(1).select(F.lit(int(epoch_id)).cast("long").alias("epoch_id"), *[F.lit(v).cast("long").alias(k) for k, v in marks.items()])
        commit.coalesce(1).write.format("jdbc").options(**self._commits()).mode("append").save()

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of all committed epochs, with ``epoch_id`` and ``run_id``."""
        opts = {k: v for k, v in self.options.items() if k != "createTableColumnTypes"}
        commits = spark.read.format("jdbc").options(**self._commits()).load().toDF("epoch_id", "run_id", "attempt")
        last = commits.groupBy("run_id", "epoch_id").agg(F.max("attempt").alias("attempt"))
        return spark.read.format("jdbc").options(**opts).load().join(last, ["run_id", "epoch_id", "attempt"], "left_semi").drop("attempt")

    def latest(self, spark: SparkSession) -> DataFrame:
        """The rows of the last committed epoch."""
        commits = spark.read.format("jdbc").options(**self._commits()).load().toDF("epoch_id", "run_id", "attempt")
        run, epoch = commits.agg(F.max_by(F.struct("run_id", "epoch_id"), "attempt")).first()[0]
        return self.read(spark).filter((F.col("run_id") == run) & (F.col("epoch_id") == epoch)).drop("run_id")


class UpsertTable:
    """Current table with one row per key; each epoch's rows replace the rows of their keys.

    Only the hash buckets that an epoch touches are written anew. A replayed epoch starts again from the
    versions before it, so replays do not change the result.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.table = BucketedTable(path, keys)

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        self.table.upsert(df, epoch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)
