"""Running statistics over the result message stream.

The stream decodes each message by the results schema, joins the prepared biography dimension
(a stream-static inner join: no join state, the static side is read again every micro-batch)
and keeps an unwindowed grouped aggregate in the state store, one state row per group. Each
trigger hands the current statistics to ``foreachBatch`` sinks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.operators.stats import group_stats
from podium.plans.messages import decode_results
from podium.schemas import DIMENSION_COLUMNS, STREAM_KEYS
from podium.sources.tables import read_if_written
from podium.streaming.sinks import EpochTable, Sink


def stats_stream(messages: DataFrame, dimension: DataFrame, keys: Sequence[str] = STREAM_KEYS, few_messages: bool = False) -> DataFrame:
    """Average height and weight, joined-row count and trigger time per group of ``keys``.

    Group columns come from the decoded message (sport, medal, country_noc) or the dimension
    (sex, athlete_country_noc); null ids and ids without a dimension row drop out, several
    dimension rows multiply a message. With ``few_messages``, for streams whose triggers are capped, the
    messages are sent to the dimension's rows, which then need no shuffle at every trigger.
    """
    decoded = decode_results(messages, keep=())
    joined = (F.broadcast(decoded) if few_messages else decoded).join(dimension.select(*DIMENSION_COLUMNS), on="athlete_id", how="inner")
    return group_stats(
        joined,
        keys,
        means={"avg_height": "height", "avg_weight": "weight"},
        count_as="athlete_count",
        stamp_as="calculation_timestamp",
    )


def live_statistics(path: str, dimension: Callable[[SparkSession], DataFrame], *sinks: Sink, keys: Sequence[str] = STREAM_KEYS) -> Sink:
    """A sink for messages that keeps the statistics of ``stats_stream``, reading the dimension at every trigger.

    A stream lists the files of a Parquet table once, when it starts. Here ``dimension`` is called with the
    session of each trigger, so rows added to its table join from the next trigger on. Sums per group are
    kept at ``path``, one partition per epoch; a replayed epoch starts again from the one before it. The
    current statistics go to each of ``sinks``.
    """
    sums = EpochTable(path)

    def run(messages: DataFrame, epoch_id: int) -> None:
        spark = messages.sparkSession
        joined = decode_results(messages, keep=()).join(dimension(spark).select(*DIMENSION_COLUMNS), on="athlete_id", how="inner")
        rows = joined.select(*keys, "height", "weight", F.lit(1).cast("long").alias("athlete_count"))
        written = read_if_written(spark, path)
        if written is not None:
            earlier = written.filter(F.col("epoch_id") < epoch_id)
            last = earlier.agg(F.max("epoch_id")).first()[0]
            rows = rows.unionByName(earlier.filter(F.col("epoch_id") == F.lit(last)).drop("epoch_id"))
        sums(rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("height", "weight", "athlete_count")]), epoch_id)
        now = read_if_written(spark, path)
        if now is None:  # no message has met a biography yet
            return
        means = [(F.col(c) / F.col("athlete_count")).alias(f"avg_{c}") for c in ("height", "weight")]
        stats = now.filter(F.col("epoch_id") == epoch_id).select(*keys, *means, "athlete_count", F.current_timestamp().alias("calculation_timestamp"))
        for sink in sinks:
            sink(stats, epoch_id)

    return run


def start(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    mode: str = "complete",
    trigger: dict | None = None,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` sink with checkpointed offsets and state.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "10 seconds"}`` for a live job); without it the query processes all
    available input and stops (``availableNow``). ``partitions`` is the number of parts of the state, which
    its first start fixes for the checkpoint; every trigger opens and saves each of them, so a stream of
    many small triggers wants few. The default is the session's number of shuffle partitions.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if partitions is None:
        return writer.start()
    conf, setting = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(setting)
    conf.set(setting, str(partitions))  # the query keeps the settings that it is started with
    try:
        return writer.start()
    finally:
        conf.set(setting, usual)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query
