"""Batch jobs over the message log: decode, encode, round trip, redelivery and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.codec import decode_json, encode_row, is_json_object
from podium.schemas import EVENTS_SCHEMA, RESULTS_SCHEMA
from podium.sources.messages import encode_messages, write_messages
from podium.sources.tables import read_table
from podium.workspace import new_run_folder

RESULT_FIELDS = RESULTS_SCHEMA.fieldNames()


def decode_results(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Result rows decoded from message values, next to the ``keep`` columns of each message.

    A value that is not a JSON object gives nulls in all eleven fields.
    """
    decoded = decode_json(F.col("value").cast("string"), RESULTS_SCHEMA)
    return messages.select(*keep, decoded.alias("__d")).select(*keep, *[F.col(f"__d.{c}").alias(c) for c in RESULT_FIELDS])


def decode_result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result message decoded by the results schema, with its partition and offset."""
    return decode_results(read_table(spark, tables_dir, "result_messages"))


def replay_messages(results: DataFrame) -> DataFrame:
    """Result rows as input-topic messages (``value`` = the row as JSON text)."""
    return encode_messages(results.select(*RESULT_FIELDS))


def replay_results_to_messages(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Encode every result row as a message, append them to the input message folder and
    return the messages read back from it."""
    topic = f"{work_dir or new_run_folder(spark, 'replay')}/event-results-in"
    write_messages(replay_messages(read_table(spark, tables_dir, "athlete_event_results")), topic)
    return spark.read.parquet(topic).select("value")


def message_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows encoded as messages and decoded back; equal to the table as a multiset."""
    msgs = replay_messages(read_table(spark, tables_dir, "athlete_event_results"))
    return decode_results(msgs, keep=())


def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per distinct non-null value: the earliest copy (then smaller partition,
    then smaller offset), with the number of copies."""
    msgs = read_table(spark, tables_dir, "result_messages").filter(F.col("value").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("__first")
    agg = msgs.groupBy("value").agg(first, F.count(F.lit(1)).alias("n_copies"))
    return agg.select(
        F.col("__first.partition").alias("partition"),
        F.col("__first.offset").alias("offset"),
        F.col("__first.timestamp").alias("timestamp"),
        "value",
        "n_copies",
    )


def decode_events_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer field ``k`` of every event's JSON props (null when absent or not an integer)."""
    schema = T.StructType([T.StructField("k", T.LongType())])
    ev = read_table(spark, tables_dir, "events")
    return ev.select("event_id", decode_json(F.col("props"), schema)["k"].alias("k"))


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event row as one JSON object text, null fields left out."""
    ev = read_table(spark, tables_dir, "events")
    return ev.select("event_id", encode_row(*EVENTS_SCHEMA.fieldNames()).alias("value"))


def late_messages(messages: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Messages whose timestamp is earlier than that of some lower offset of their partition.

    ``lateness_us`` is the greatest earlier timestamp minus the message's own. The running
    maximum is a two-level scan: offsets are cut into blocks, the maximum of every earlier
    block comes from a small per-block table, and only the rest of the message's own block is
    scanned with a window. No task ever holds more than one block of one partition, however
    few partitions the topic has.
    """
    m = messages.select("partition", "offset", "timestamp", F.floor(F.col("offset") / block_size).alias("__blk"))
    blocks = m.groupBy("partition", "__blk").agg(F.max("timestamp").alias("__bmax"))
    wb = Window.partitionBy("partition").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("partition", "__blk", F.max("__bmax").over(wb).alias("__before_block"))
    wi = Window.partitionBy("partition", "__blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("__before_in", F.max("timestamp").over(wi))
    j = m.join(blocks, on=["partition", "__blk"], how="inner")
    prev = F.greatest(F.col("__before_in"), F.col("__before_block"))
    late = j.select("partition", "offset", "timestamp", prev.alias("__prev")).filter(F.col("__prev") > F.col("timestamp"))
    return late.select(
        "partition",
        "offset",
        "timestamp",
        (F.unix_micros("__prev") - F.unix_micros("timestamp")).alias("lateness_us"),
    )


def message_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late messages of the result topic and how late they are, to size watermarks."""
    return late_messages(read_table(spark, tables_dir, "result_messages"))


def field_types(text: Column) -> Column:
    """Top-level fields of a JSON object text as an array of (``field``, ``json_type``).

    Types are string, integer (written without fraction or exponent), fraction, boolean, null, object and
    array. Of a repeated name the last counts. Where an object further down repeats a name, types are
    told by the texts alone, so a string such as "5" counts as an integer.
    """
    return _types(*_parsed(text))


def _parsed(text: Column) -> tuple[Column, Column]:
    """The fields of a JSON object as a map of their texts, and the SQL types of their values as an array."""
    texts = F.from_json(text, T.MapType(T.StringType(), T.StringType()))
    values = F.map_values(F.from_json(text, T.MapType(T.StringType(), T.VariantType())))
    return texts, F.transform(values, F.schema_of_variant)


def _types(texts: Column, kinds: Column) -> Column:
    """``field_types`` of an object that is parsed already."""

    def json_type(value: Column, kind: Column) -> Column:
        nested = F.when(value.isNull(), "VOID").when(value.startswith("{"), "OBJECT").when(value.startswith("["), "ARRAY")
        kind = F.coalesce(kind, nested, F.schema_of_variant(F.try_parse_json(value)), F.lit("STRING"))
        return (
            F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(value.rlike(r"^-?[0-9]+\z"), "integer").otherwise("fraction")
        )

    def entry(name: Column, at: Column) -> Column:
        later = F.slice(F.map_keys(texts), at + 2, F.size(texts))
        found = F.struct(name.alias("field"), json_type(F.get(F.map_values(texts), at), F.get(kinds, at)).alias("json_type"))
        return F.when(~F.array_contains(later, name), found)

    return F.filter(F.transform(F.map_keys(texts), entry), lambda e: e.isNotNull())


def schema_drift(messages: DataFrame, schema: T.StructType = RESULTS_SCHEMA) -> DataFrame:
    """Fields and JSON types that JSON object messages carry, against the declared ``schema``.

    Per (``field``, ``json_type``): whether the field is ``declared``, ``n_messages`` with that pair, and
    ``n_lost``, those whose value the decoded row lacks. Declared fields that a message lacks count
    as ``absent``.
    """
    text, names = F.col("text"), F.array(*[F.lit(c) for c in schema.fieldNames()])
    objects = messages.select(F.col("value").cast("string").alias("text")).filter(is_json_object(text))
    # Parsed into columns first: an expression on array elements would parse the text again for each of them.
    texts, kinds = _parsed(text)
    parsed = objects.select(texts.alias("texts"), kinds.alias("kinds"), decode_json(text, schema).alias("row"))
    # Listed before ``inline``, which would have the list made again for every field of a message.
    null_fields = F.array_compact(F.array(*[F.when(F.col("row")[c].isNull(), F.lit(c)) for c in schema.fieldNames()]))
    decoded = parsed.select(_types(F.col("texts"), F.col("kinds")).alias("found"), null_fields.alias("null_fields"))
    missing = F.array_except(names, F.transform("found", lambda e: e["field"]))
    absent = F.transform(missing, lambda c: F.struct(c.alias("field"), F.lit("absent").alias("json_type")))
    rows = decoded.select("null_fields", F.inline(F.concat("found", absent)))
    declared = F.array_contains(names, F.col("field"))
    lost = ~F.col("json_type").isin("null", "absent") & (~declared | F.array_contains("null_fields", F.col("field")))
    counts = rows.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(lost).alias("n_lost"))
    return counts.select("field", "json_type", declared.alias("declared"), "n_messages", "n_lost")


def message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the result messages carry against the results schema, to find values lost in decoding."""
    return schema_drift(read_table(spark, tables_dir, "result_messages"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_TEXT_FIELDS = ["edition", "country_noc", "sport", "event", "athlete", "pos", "medal", "isTeamSport"]
_INT_FIELDS = {"edition_id": "INTEGER", "result_id": "BIGINT", "athlete_id": "BIGINT"}


def _decode_sql(text: str) -> str:
    is_obj = f"(try(json_valid({text})) AND json_type(try_cast({text} AS JSON)) = 'OBJECT')"
    parts = []
    for f in RESULT_FIELDS:
        path = f"'$.\"{f}\"'"
        if f in _INT_FIELDS:
            val = (
                f"CASE WHEN json_type({text}, {path}) IN ('UBIGINT', 'BIGINT') "
                f"THEN TRY_CAST(json_extract({text}, {path}) AS {_INT_FIELDS[f]}) END"
            )
        else:
            val = f"CASE WHEN json_type({text}, {path}) <> 'NULL' THEN json_extract_string({text}, {path}) END"
        parts.append(f'CASE WHEN {is_obj} THEN {val} END AS "{f}"')
    return ", ".join(parts)


DECODE_RESULT_MESSAGES_SQL = f"""
SELECT "partition", "offset", {_decode_sql('t')}
FROM (SELECT "partition", "offset", decode(value) AS t FROM result_messages)
"""

DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
  arg_min("offset", ("timestamp", "partition", "offset")) AS "offset", min("timestamp") AS "timestamp",
  value, count(*) AS n_copies
FROM result_messages WHERE value IS NOT NULL GROUP BY value
"""

DECODE_EVENTS_PROPS_SQL = """
SELECT event_id, CASE WHEN try(json_valid(props)) AND json_type(try_cast(props AS JSON)) = 'OBJECT'
  AND json_type(props, '$.k') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS k
FROM events
"""

MESSAGE_ROUNDTRIP_SQL = "SELECT * FROM athlete_event_results"

MESSAGE_LATENESS_REPORT_SQL = """
SELECT "partition", "offset", "timestamp", epoch_us(prev) - epoch_us("timestamp") AS lateness_us FROM (
  SELECT "partition", "offset", "timestamp", max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM result_messages)
WHERE prev > "timestamp"
"""

_DECLARED = ", ".join(f"'{c}'" for c in RESULT_FIELDS)
_INT_LOST = " OR ".join(
    f"(field = '{c}' AND NOT (json_type = 'integer' AND TRY_CAST(json_extract_string(t, '$.\"{c}\"') AS {k}) IS NOT NULL))" for c, k in _INT_FIELDS.items()
)
MESSAGE_SCHEMA_DRIFT_SQL = f"""
WITH o AS (SELECT decode(value) AS t FROM result_messages
    WHERE try(json_valid(decode(value))) AND json_type(try_cast(decode(value) AS JSON)) = 'OBJECT'),
  f AS (SELECT t, unnest(json_keys(t)) AS field FROM o),
  k AS (SELECT t, field, CASE json_type(t, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer'
      WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' ELSE 'array' END AS json_type FROM f
    UNION ALL SELECT t, field, 'absent' FROM o, (SELECT unnest([{_DECLARED}]) AS field) WHERE NOT list_contains(json_keys(t), field))
SELECT field, json_type, field IN ({_DECLARED}) AS declared, count(*) AS n_messages,
  count(*) FILTER (WHERE json_type NOT IN ('null', 'absent') AND (field NOT IN ({_DECLARED}) OR {_INT_LOST})) AS n_lost
FROM k GROUP BY field, json_type
"""
