"""Canonical schemas of the athlete-results domain.

Biographies are the dimension (one exported row per athlete, with copies), event results the
fact (one row per athlete per event result). Numbers and dates arrive as text in the
biography, which is why height, weight and born are strings here.
"""

from pyspark.sql import types as T

BIO_SCHEMA = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("born", T.StringType()),
        T.StructField("height", T.StringType()),
        T.StructField("weight", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_noc", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("special_notes", T.StringType()),
    ]
)

RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("edition", T.StringType()),
        T.StructField("edition_id", T.IntegerType()),
        T.StructField("country_noc", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("result_id", T.LongType()),
        T.StructField("athlete", T.StringType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("pos", T.StringType()),
        T.StructField("medal", T.StringType()),
        T.StructField("isTeamSport", T.StringType()),
    ]
)

# Kafka-shaped message record: the message log table and a Kafka source share it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Landed CSV files kept as rows: one row per file with its whole text.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

# Prepared dimension of the streaming join (measures typed, NOC renamed).
DIMENSION_COLUMNS = ["athlete_id", "name", "sex", "born", "height", "weight", "country", "athlete_country_noc"]

STREAM_STATS_SCHEMA = T.StructType(
    [
        T.StructField("sport", T.StringType()),
        T.StructField("medal", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("athlete_country_noc", T.StringType()),
        T.StructField("avg_height", T.DoubleType()),
        T.StructField("avg_weight", T.DoubleType()),
        T.StructField("athlete_count", T.LongType()),
        T.StructField("calculation_timestamp", T.TimestampType()),
    ]
)

# Group keys of the two statistics: the batch gold zone groups by the country the athlete
# entered for in the result, the streaming statistics by the biography's country.
GOLD_KEYS = ["sport", "medal", "sex", "country_noc"]
STREAM_KEYS = ["sport", "medal", "sex", "athlete_country_noc"]

# Athlete id used by the exports for unidentified team members.
PLACEHOLDER_ATHLETE_ID = 1000

# Medal words as they read after silver cleaning.
MEDALS = ["gold", "silver", "bronze"]

TABLE_SCHEMAS = {"athlete_bio": BIO_SCHEMA, "athlete_event_results": RESULTS_SCHEMA}
