"""Message logs: the Kafka topic of result rows, or a folder of message files with the same
record shape (key, value, topic, partition, offset, timestamp, timestampType).

Production jobs read and write Kafka; the same jobs run offline over a message folder, which
Spark's file source streams file by file. ``max_files_per_trigger`` on a folder plays the part
of ``maxOffsetsPerTrigger`` on a topic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from podium.functions.codec import encode_row
from podium.schemas import MESSAGE_SCHEMA


def encode_messages(df: DataFrame) -> DataFrame:
    """One message per row: ``value`` is the row as JSON text, null fields left out."""
    return df.select(encode_row().alias("value"))


def write_messages(
    messages: DataFrame,
    target: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    max_records_per_file: int | None = None,
) -> None:
    """Append messages (a ``value`` column, optionally ``key``) to a topic or message folder.

    ``fmt="kafka"`` writes to the topic named in ``options`` (bootstrap servers, topic and
    security settings all come from the caller). Any file format appends to ``target``;
    ``max_records_per_file`` bounds the messages per file so a reader can cap each trigger.
    """
    writer = messages.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
        return
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.mode("append").format(fmt).save(target)


def open_message_stream(
    spark: SparkSession,
    source: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of messages.

    Kafka: ``fmt="kafka"`` with the caller's options (``subscribe``, servers, security);
    the start position defaults to ``earliest`` so rows written before the first start are
    read. Files: ``source`` is a folder of message files with the Kafka record schema;
    ``file_glob`` picks files inside it.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt).options(**opts)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)
