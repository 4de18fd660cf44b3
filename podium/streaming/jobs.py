"""Streaming jobs over the exported tables.

The message log (``result_messages``) and the landed files are read as file streams; in
production the same definitions read Kafka (see ``podium.sources.messages``). Every job runs
with ``availableNow`` into sinks under a fresh run folder and returns what its sinks hold.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.codec import is_json_object
from podium.functions.text import clean_string
from podium.operators.cleaning import clean_text, prepare_dimension
from podium.plans.analytics import distinct_estimate
from podium.plans.messages import _decode_sql, decode_results, replay_messages
from podium.plans.refinement import PREPARE_BIO_DIMENSION_SQL
from podium.schemas import BIO_SCHEMA, EVENTS_SCHEMA, LANDING_SCHEMA, MEDALS, RESULTS_SCHEMA, STREAM_KEYS, TABLE_SCHEMAS
from podium.sources.landing import parse_records, split_records
from podium.sources.jdbc import read_jdbc
from podium.sources.messages import open_message_stream, write_messages
from podium.sources.tables import read_if_written, read_table, stream_path
from podium.streaming.sinks import EpochTable, JdbcTable, TopicSink, UpsertTable, fan_out
from podium.streaming.stats import live_statistics, run_to_end, start, stats_stream
from podium.workspace import new_run_folder

RESULT_FIELDS = RESULTS_SCHEMA.fieldNames()


def message_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The result message log of ``tables_dir`` read as a stream from its first message."""
    return open_message_stream(
        spark, stream_path(tables_dir, "result_messages"), max_files_per_trigger=max_files_per_trigger
    )


def dimension(spark: SparkSession, tables_dir: str, freeze: bool = False) -> DataFrame:
    """The prepared biography dimension; ``freeze`` materialises one snapshot for the run."""
    dim = prepare_dimension(read_table(spark, tables_dir, "athlete_bio"))
    return dim.persist() if freeze else dim


class StatsRun:
    """One run of the statistics stream: its checkpoint, output topic and statistics table."""

    def __init__(self, spark: SparkSession, root: str, keys=STREAM_KEYS, upsert: bool = False):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.checkpoint = f"{root}/checkpoint"
        self.topic = TopicSink(f"{root}/stats-topic")
        self.table = EpochTable(f"{root}/statistics")
        self.upsert = UpsertTable(f"{root}/statistics-current", self.keys) if upsert else None

    def run(self, messages: DataFrame, dim: DataFrame, trigger: dict | None = None, few_messages: bool = False):
        """Process the available messages; ``few_messages`` suits streams whose triggers are capped."""
        stream = stats_stream(messages, dim, self.keys, few_messages)
        if self.upsert is not None:
            sink, mode = fan_out(self.topic, self.upsert), "update"
        else:
            sink, mode = fan_out(self.topic, self.table), "complete"
        return run_to_end(start(stream, sink, self.checkpoint, mode=mode, trigger=trigger, partitions=2 if few_messages else None))

    def final(self) -> DataFrame:
        if self.upsert is not None:
            return self.upsert.current(self.spark)
        return self.table.latest(self.spark)


def _stats_job(spark, tables_dir, work_dir, keys=STREAM_KEYS, upsert=False, freeze=False) -> StatsRun:
    run = StatsRun(spark, work_dir or new_run_folder(spark, "stream-stats"), keys, upsert)
    run.run(message_stream(spark, tables_dir), dimension(spark, tables_dir, freeze))
    return run


def stream_avg_stats(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Final running statistics per (sport, medal, sex, athlete country) over the message stream.

    Each trigger writes the statistics to the output topic, then to the statistics table.
    """
    return _stats_job(spark, tables_dir, work_dir).final()


def stream_stats_by_entry_noc(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The statistics stream grouped by the entry country of each result message."""
    return _stats_job(spark, tables_dir, work_dir, keys=["sport", "medal", "sex", "country_noc"]).final()


def stream_stats_snapshots(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every trigger's full statistics table, tagged with the trigger's epoch_id."""
    run = _stats_job(spark, tables_dir, work_dir)
    rows = run.table.read(spark)
    return rows.select("epoch_id", *[c for c in rows.columns if c != "epoch_id"])


def publish_stats_messages(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The JSON messages the statistics stream wrote to its output topic."""
    return _stats_job(spark, tables_dir, work_dir).topic.read(spark)


def stream_stats_upsert_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current statistics table kept by upserting the groups each trigger changed."""
    return _stats_job(spark, tables_dir, work_dir, upsert=True).final()


def database_dimension(spark: SparkSession, options: Mapping[str, str], num_partitions: int = 4) -> DataFrame:
    """The biography dimension in a database, which a stream reads again at every trigger.

    Biographies added or changed between triggers join from then on. (The files of a Parquet table are
    listed once, when a stream starts.)
    """
    return prepare_dimension(read_jdbc(spark, options, BIO_SCHEMA, partition_column="athlete_id", num_partitions=num_partitions))


def stream_live_dimension(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The statistics stream with the biographies read again at every trigger."""
    run = StatsRun(spark, work_dir or new_run_folder(spark, "live-dimension"))
    sink = live_statistics(f"{run.root}/sums", lambda session: dimension(session, tables_dir), run.topic, run.table)
    run_to_end(start(message_stream(spark, tables_dir), fan_out(sink), run.checkpoint, mode="append"))
    return run.final()


def statistics_application(
    spark: SparkSession,
    bio: Mapping[str, str],
    results: Mapping[str, str],
    statistics: Mapping[str, str],
    root: str,
    max_messages: int | None = None,
) -> DataFrame:
    """The whole streaming application between a database, a message topic and a statistics table.

    Reads the results table, writes each row as a message to the input topic, streams the topic from its
    first message and joins it with the biographies, read again at every trigger. Each trigger writes the
    current statistics to the output topic, then to the statistics table. ``bio``, ``results`` and
    ``statistics`` are the JDBC options of the three tables; topics and checkpoint live under ``root``.
    ``max_messages`` caps the messages of a trigger. Called again with the same ``root``, it goes on where
    it stopped. Returns the statistics of the last trigger, read back from the database.
    """
    topic = f"{root}/event-results-in"
    if read_if_written(spark, topic) is None:
        rows = read_jdbc(spark, results, RESULTS_SCHEMA, partition_column="result_id", num_partitions=4)
        write_messages(replay_messages(rows), topic, max_records_per_file=max_messages)
    messages = open_message_stream(spark, topic, max_files_per_trigger=1 if max_messages else None)
    table = JdbcTable(statistics)
    sink = fan_out(TopicSink(f"{root}/stats-topic"), table)
    run_to_end(start(stats_stream(messages, database_dimension(spark, bio)), sink, f"{root}/checkpoint"))
    return table.latest(spark)


def stream_events_by_segment(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Events per customer segment over the events table read as a stream."""
    root = work_dir or new_run_folder(spark, "stream-segments")
    events = spark.readStream.schema(EVENTS_SCHEMA).parquet(stream_path(tables_dir, "events"))
    cust = read_table(spark, tables_dir, "customer").select(F.col("c_custkey").alias("user_id"), "c_mktsegment")
    stats = events.join(cust, on="user_id", how="inner").groupBy("c_mktsegment").agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("value").alias("avg_value")
    )
    table = EpochTable(f"{root}/segments")
    run_to_end(start(stats, fan_out(table), f"{root}/checkpoint"))
    return table.latest(spark)


def stream_approx_distinct_athletes(spark: SparkSession, tables_dir: str, work_dir: str | None = None, lg_k: int = 14) -> DataFrame:
    """Estimated distinct athletes per sport over the message stream; each group's state is a
    fixed-size HyperLogLog sketch, whatever the number of athletes."""
    root = work_dir or new_run_folder(spark, "stream-approx")
    rows = decode_results(message_stream(spark, tables_dir), keep=()).filter(
        F.col("athlete_id").isNotNull() & F.col("sport").isNotNull()
    )
    agg = rows.groupBy("sport").agg(distinct_estimate("athlete_id", lg_k).alias("approx_athletes"))
    table = UpsertTable(f"{root}/approx", ["sport"])
    run_to_end(start(agg, fan_out(table), f"{root}/checkpoint", mode="update"))
    return table.current(spark)


def stream_hourly_message_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Messages per one-hour window of message time, with a 12-hour watermark.

    Update mode emits every window a trigger changed, so windows still open when the input
    ends are in the table too; the watermark bounds the state to the windows it may still
    change.
    """
    root = work_dir or new_run_folder(spark, "stream-hourly")
    msgs = message_stream(spark, tables_dir).withWatermark("timestamp", "12 hours")
    counts = msgs.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("n_null")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_messages", "n_null")
    table = UpsertTable(f"{root}/hourly", ["window_start"])
    run_to_end(start(counts, fan_out(table), f"{root}/checkpoint", mode="update"))
    return table.current(spark)


def stream_live_medal_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live medal count per country: each (result, country, medal) counts once, so team mates
    and redelivered messages add nothing. Changed countries are upserted each trigger."""
    root = work_dir or new_run_folder(spark, "stream-medals")
    rows = decode_results(message_stream(spark, tables_dir), keep=()).select(
        "result_id",
        F.upper(F.trim(F.col("country_noc"))).alias("country_noc"),
        clean_string("medal").alias("medal"),
    )
    medals = rows.filter(F.col("result_id").isNotNull() & F.col("medal").isin(MEDALS)).dropDuplicates(
        ["result_id", "country_noc", "medal"]
    )

    def n(kind: str):
        return F.count(F.when(F.col("medal") == kind, F.lit(1))).alias(kind)

    table_df = medals.groupBy("country_noc").agg(n("gold"), n("silver"), n("bronze")).withColumn(
        "total", F.col("gold") + F.col("silver") + F.col("bronze")
    )
    table = UpsertTable(f"{root}/medals", ["country_noc"])
    run_to_end(start(table_df, fan_out(table), f"{root}/checkpoint", mode="update"))
    return table.current(spark)


def dedupe_stream(messages: DataFrame) -> DataFrame:
    """Messages with a non-null value, each distinct value passing once across triggers.

    The dedupe state keys on a SHA-256 digest of the value (32 bytes per distinct payload)
    instead of the payload itself.
    """
    return (
        messages.filter(F.col("value").isNotNull())
        .withColumn("__digest", F.sha2(F.col("value"), 256))
        .dropDuplicates(["__digest"])
        .select("partition", "offset", "timestamp", "value")
    )


def stream_dedupe_messages(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Redelivered messages dropped from the stream before any sink; first seen copy kept."""
    root = work_dir or new_run_folder(spark, "stream-dedupe")
    table = EpochTable(f"{root}/messages")
    run_to_end(start(dedupe_stream(message_stream(spark, tables_dir)), fan_out(table), f"{root}/checkpoint", mode="append"))
    return table.read(spark).drop("epoch_id")


def quarantine_rows(messages: DataFrame) -> DataFrame:
    """Messages whose value is missing or not a JSON object, with the raw text."""
    text = F.col("value").cast("string")
    return messages.filter(~is_json_object(text)).select("partition", "offset", text.alias("raw"))


def bronze_rows(messages: DataFrame) -> DataFrame:
    """Decoded result rows of messages whose value is a JSON object, with partition and offset."""
    return decode_results(messages.filter(is_json_object(F.col("value").cast("string"))))


def stream_decode_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Messages that cannot be decoded, set aside in their own table."""
    root = work_dir or new_run_folder(spark, "stream-quarantine")
    table = EpochTable(f"{root}/quarantine")
    bad = quarantine_rows(message_stream(spark, tables_dir))
    run_to_end(start(bad, fan_out(table), f"{root}/checkpoint", mode="append"))
    return table.read(spark, bad.schema).drop("epoch_id")


def messages_to_bronze_sinks(root: str) -> tuple[EpochTable, EpochTable]:
    return EpochTable(f"{root}/bronze/athlete_event_results", bronze_rows), EpochTable(f"{root}/quarantine", quarantine_rows)


def stream_messages_to_bronze(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every decodable message landed once as a typed bronze row; the rest quarantined."""
    root = work_dir or new_run_folder(spark, "stream-bronze")
    bronze, quarantine = messages_to_bronze_sinks(root)
    messages = message_stream(spark, tables_dir)
    run_to_end(start(messages, fan_out(bronze, quarantine), f"{root}/checkpoint", mode="append"))
    return bronze.read(spark, bronze_rows(messages).schema).drop("epoch_id")


def silver_stream(messages: DataFrame) -> DataFrame:
    """Decoded, cleaned result rows, each distinct cleaned row passing once across triggers.

    Rows whose eleven fields are all null (undecodable messages) are left out. The dedupe state
    keys on a SHA-256 digest of the cleaned row.
    """
    rows = clean_text(decode_results(messages, keep=()))
    any_field = F.lit(False)
    for c in RESULT_FIELDS:
        any_field = any_field | F.col(c).isNotNull()
    digest = F.sha2(F.to_json(F.struct(*RESULT_FIELDS)), 256)
    return rows.filter(any_field).withColumn("__digest", digest).dropDuplicates(["__digest"]).drop("__digest")


def stream_silver_results(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Silver results built from the message stream, new distinct rows appended per trigger."""
    root = work_dir or new_run_folder(spark, "stream-silver")
    table = EpochTable(f"{root}/silver/athlete_event_results")
    rows = silver_stream(message_stream(spark, tables_dir))
    run_to_end(start(rows, fan_out(table), f"{root}/checkpoint", mode="append"))
    return table.read(spark, rows.schema).drop("epoch_id")


def landing_sinks(root: str):
    """Bronze zones of both tables, the quarantine, and the ingest log of one landing stream."""

    def bronze_of(table: str):
        schema = TABLE_SCHEMAS[table]

        def rows(records: DataFrame) -> DataFrame:
            mine = records.filter((F.col("table_name") == table) & (F.size("fields") == F.size("header")))
            return parse_records(mine, schema).select(*schema.fieldNames(), F.col("file_name").alias("source_file"))

        return EpochTable(f"{root}/bronze/{table}", rows)

    def misfits(records: DataFrame) -> DataFrame:
        return records.filter(F.size("fields") != F.size("header")).select(
            "file_name", "record_no", F.size("fields").alias("n_fields"), F.size("header").alias("n_expected")
        )

    def log_rows(records: DataFrame) -> DataFrame:
        ok = records.filter(F.size("fields") == F.size("header"))
        aid = F.get(F.col("fields"), (F.array_position(F.col("header"), "athlete_id") - 1).cast("int"))
        return ok.select(
            "table_name", "file_name", "record_no", F.when(aid.rlike(r"^[+-]?[0-9]+\z"), aid.try_cast("long")).alias("athlete_id")
        )

    return (
        bronze_of("athlete_bio"),
        bronze_of("athlete_event_results"),
        EpochTable(f"{root}/quarantine", misfits),
        EpochTable(f"{root}/ingested", log_rows),
    )


def landing_stream(spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files (one row per file) read as a stream and split into CSV records."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return split_records(reader.parquet(source))


def run_landing_stream(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    sinks = landing_sinks(root)
    run_to_end(start(records, fan_out(*sinks), f"{root}/checkpoint", mode="append"))
    return sinks[3].read(spark).drop("epoch_id")


def stream_landing_to_bronze(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landed CSV files ingested as a file stream into both bronze zones, each file once."""
    root = work_dir or new_run_folder(spark, "stream-landing")
    return run_landing_stream(spark, landing_stream(spark, stream_path(tables_dir, "landing_csv")), root)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)


_DECODED = f"""decoded AS (SELECT "partition", "offset", value, {_decode_sql('t')}
  FROM (SELECT "partition", "offset", value, decode(value) AS t FROM result_messages))"""
_IS_OBJ = "(try(json_valid(decode(value))) AND json_type(try_cast(decode(value) AS JSON)) = 'OBJECT')"


def _stream_stats_sql(noc: str) -> str:
    return f"""
WITH {_DECODED}, d AS ({PREPARE_BIO_DIMENSION_SQL})
SELECT m.sport, m.medal, d.sex, {noc}, avg(d.height) AS avg_height, avg(d.weight) AS avg_weight,
  count(*) AS athlete_count, CAST(now() AS TIMESTAMP) AS calculation_timestamp
FROM decoded m JOIN d ON m.athlete_id = d.athlete_id
GROUP BY ALL
"""


STREAM_AVG_STATS_SQL = _stream_stats_sql("d.athlete_country_noc")
STREAM_STATS_BY_ENTRY_NOC_SQL = _stream_stats_sql("m.country_noc")

STREAM_HOURLY_MESSAGE_COUNTS_SQL = """
SELECT CAST(date_trunc('hour', "timestamp") AS TIMESTAMP) AS window_start,
  CAST(date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
  count(*) AS n_messages, count(*) FILTER (WHERE value IS NULL) AS n_null
FROM result_messages GROUP BY 1, 2
"""

STREAM_LIVE_MEDAL_TABLE_SQL = f"""
WITH {_DECODED}, m AS (SELECT DISTINCT result_id, upper(trim(country_noc)) AS country_noc, trim(lower(medal)) AS medal
  FROM decoded WHERE result_id IS NOT NULL AND trim(lower(medal)) IN ('gold', 'silver', 'bronze'))
SELECT country_noc, count(*) FILTER (WHERE medal = 'gold') AS gold, count(*) FILTER (WHERE medal = 'silver') AS silver,
  count(*) FILTER (WHERE medal = 'bronze') AS bronze, count(*) AS total
FROM m GROUP BY country_noc
"""

STREAM_DECODE_QUARANTINE_SQL = f"""
SELECT "partition", "offset", decode(value) AS raw FROM result_messages WHERE NOT coalesce({_IS_OBJ}, false)
"""

_FIELDS_SQL = ", ".join(f'"{c}"' for c in RESULT_FIELDS)

STREAM_MESSAGES_TO_BRONZE_SQL = f"""
WITH {_DECODED} SELECT "partition", "offset", {_FIELDS_SQL} FROM decoded WHERE coalesce({_IS_OBJ}, false)
"""

STREAM_SILVER_RESULTS_SQL = f"""
WITH {_DECODED}
SELECT DISTINCT trim(lower(edition)) AS edition, edition_id, trim(lower(country_noc)) AS country_noc,
  trim(lower(sport)) AS sport, trim(lower(event)) AS event, result_id, trim(lower(athlete)) AS athlete, athlete_id,
  trim(lower(pos)) AS pos, trim(lower(medal)) AS medal, trim(lower("isTeamSport")) AS "isTeamSport"
FROM decoded WHERE NOT ({' AND '.join(f'"{c}" IS NULL' for c in RESULT_FIELDS)})
"""
