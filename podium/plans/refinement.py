"""Single-table cleaning jobs: text, measures, dates, positions and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from podium.functions.dates import parse_compact_date
from podium.functions.numbers import weight_kg
from podium.functions.text import clean_string
from podium.operators.cleaning import cast_measures, dedupe, prepare_dimension, refine, valid_measures
from podium.plans.medallion import SILVER_BIO_SQL, SILVER_RESULTS_SQL, _clean
from podium.sources.tables import read_table


def clean_text_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text lower-cased and stripped of U+0020 spaces at both ends."""
    return read_table(spark, tables_dir, "documents").select("doc_id", clean_string("text").alias("text"))


def dedupe_clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned document texts (null counts as one value)."""
    return dedupe(clean_text_documents(spark, tables_dir).select("text"))


def weight_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight text next to its number: integer ranges become midpoints, other text null."""
    bio = read_table(spark, tables_dir, "athlete_bio")
    return bio.select("athlete_id", "weight", weight_kg("weight").alias("weight_kg"))


def valid_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Biographies whose height and weight both read as positive numbers, unchanged."""
    return valid_measures(read_table(spark, tables_dir, "athlete_bio"))


def parse_born_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact birth dates parsed into dates, next to the text they came from."""
    bio = read_table(spark, tables_dir, "athlete_bio")
    return bio.select("athlete_id", "born", parse_compact_date("born").alias("born_date"))


def cast_measures_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Biographies with height and weight replaced by doubles (null where not a number)."""
    return cast_measures(read_table(spark, tables_dir, "athlete_bio"))


def dedupe_results_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate result rows dropped, without any text cleaning."""
    return dedupe(read_table(spark, tables_dir, "athlete_event_results"))


def prepare_bio_dimension(spark: SparkSession, tables_dir: str, kept: Observation | None = None) -> DataFrame:
    """The biography dimension of the streaming statistics.

    ``kept`` takes the number of its rows (``rows``) as a load metric from the first job that reads it,
    without a pass of its own.
    """
    dim = prepare_dimension(read_table(spark, tables_dir, "athlete_bio"))
    return dim.observe(kept, F.count(F.lit(1)).alias("rows")) if kept else dim


def bio_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes whose silver biography rows still disagree (they multiply joined results)."""
    silver = refine(read_table(spark, tables_dir, "athlete_bio"))
    return (
        silver.filter(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("height").alias("n_heights"),
            F.countDistinct("weight").alias("n_weights"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def edition_id_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver results with missing edition ids filled from other rows of the same edition text.

    The map from edition text to ids is one row per edition, so it is small; ids are filled
    only where exactly one id is seen with the text, and existing ids are never changed.
    """
    silver = refine(read_table(spark, tables_dir, "athlete_event_results"))
    ids = (
        silver.filter(F.col("edition").isNotNull() & F.col("edition_id").isNotNull())
        .groupBy("edition")
        .agg(F.min("edition_id").alias("__id"), F.max("edition_id").alias("__max"))
        .filter(F.col("__id") == F.col("__max"))
        .select("edition", "__id")
    )
    cols = silver.columns
    joined = silver.join(ids, on="edition", how="left")
    return joined.select(
        *[F.coalesce(F.col("edition_id"), F.col("__id")).alias(c) if c == "edition_id" else F.col(c) for c in cols]
    )


def pos_status_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishing position split into place, tie flag and non-finish status."""
    silver = refine(read_table(spark, tables_dir, "athlete_event_results"))
    pos = F.col("pos")
    digits = pos.rlike(r"^[0-9]+\z")
    tied = pos.rlike(r"^=[0-9]+\z")
    status = pos.isin("dns", "dnf", "ac", "dq")
    place = F.when(digits, pos.try_cast("int")).when(tied, F.ltrim(pos, F.lit("=")).try_cast("int"))
    return silver.select(
        "result_id",
        "athlete_id",
        "pos",
        place.alias("place"),
        F.when(digits, F.lit(False)).when(tied, F.lit(True)).alias("tied"),
        F.when(status, F.upper(pos)).alias("status"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CLEAN_TEXT_DOCUMENTS_SQL = f"SELECT doc_id, {_clean('text')} AS text FROM documents"
DEDUPE_CLEAN_DOCUMENTS_SQL = f"SELECT DISTINCT {_clean('text')} AS text FROM documents"

WEIGHT_KG_SQL = (
    "CASE WHEN regexp_full_match(weight, '[0-9]+-[0-9]+') THEN (CAST(regexp_extract(weight, '^([0-9]+)-', 1) AS DOUBLE)"
    " + CAST(regexp_extract(weight, '-([0-9]+)$', 1) AS DOUBLE)) / 2"
    " WHEN regexp_full_match(weight, '[0-9]+\\.?[0-9]*') THEN CAST(weight AS DOUBLE) END"
)
WEIGHT_MIDPOINT_SQL = f"SELECT athlete_id, weight, {WEIGHT_KG_SQL} AS weight_kg FROM athlete_bio"


def decimal_sql(c: str) -> str:
    s = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) WHEN lower({s}) = 'nan' THEN 'NaN'::DOUBLE END"
    )


def _ok(c: str) -> str:
    v = decimal_sql(c)
    return f"(({v}) IS NOT NULL AND NOT isnan({v}) AND ({v}) > 0)"


VALID_MEASURES_SQL = f"SELECT * FROM athlete_bio WHERE {_ok('height')} AND {_ok('weight')}"

CAST_MEASURES_DOUBLE_SQL = f"""
SELECT athlete_id, name, sex, born, {decimal_sql('height')} AS height, {decimal_sql('weight')} AS weight,
  country, country_noc, description, special_notes FROM athlete_bio
"""

def compact_date_sql(c: str) -> str:
    from podium.functions.dates import MONTH_NAMES

    pat = "'^([0-9]{1,2})([A-Za-z]+)([0-9]{4})$'"
    word = f"lower(regexp_extract({c}, {pat}, 2))"
    month = "CASE " + " ".join(
        f"WHEN {word} IN ('{m}', '{m[:3]}') THEN '{i}'" for i, m in enumerate(MONTH_NAMES, start=1)
    ) + " END"
    iso = f"regexp_extract({c}, {pat}, 3) || '-' || ({month}) || '-' || regexp_extract({c}, {pat}, 1)"
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}[A-Za-z]+[0-9]{{4}}') THEN CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) END"


PARSE_BORN_DATE_SQL = f"SELECT athlete_id, born, {compact_date_sql('born')} AS born_date FROM athlete_bio"

DEDUPE_RESULTS_ROWS_SQL = "SELECT DISTINCT * FROM athlete_event_results"

PREPARE_BIO_DIMENSION_SQL = f"""
SELECT athlete_id, name, sex, {compact_date_sql('born')} AS born, {decimal_sql('height')} AS height,
  {decimal_sql('weight')} AS weight, country, country_noc AS athlete_country_noc
FROM athlete_bio WHERE {_ok('height')} AND {_ok('weight')}
"""

BIO_KEY_CONFLICTS_SQL = f"""
SELECT athlete_id, count(*) AS n_rows, count(DISTINCT height) AS n_heights, count(DISTINCT weight) AS n_weights
FROM ({SILVER_BIO_SQL}) WHERE athlete_id IS NOT NULL GROUP BY athlete_id HAVING count(*) >= 2
"""

EDITION_ID_REPAIR_SQL = f"""
WITH sr AS ({SILVER_RESULTS_SQL}),
m AS (SELECT edition, min(edition_id) AS id FROM sr WHERE edition IS NOT NULL AND edition_id IS NOT NULL
      GROUP BY edition HAVING min(edition_id) = max(edition_id))
SELECT sr.edition, coalesce(sr.edition_id, m.id) AS edition_id, sr.country_noc, sr.sport, sr.event, sr.result_id,
  sr.athlete, sr.athlete_id, sr.pos, sr.medal, sr."isTeamSport"
FROM sr LEFT JOIN m ON sr.edition = m.edition
"""

POS_STATUS_PARSE_SQL = f"""
SELECT result_id, athlete_id, pos,
  CASE WHEN regexp_full_match(pos, '[0-9]+') THEN TRY_CAST(pos AS INTEGER)
       WHEN regexp_full_match(pos, '=[0-9]+') THEN TRY_CAST(substr(pos, 2) AS INTEGER) END AS place,
  CASE WHEN regexp_full_match(pos, '[0-9]+') THEN false WHEN regexp_full_match(pos, '=[0-9]+') THEN true END AS tied,
  CASE WHEN pos IN ('dns', 'dnf', 'ac', 'dq') THEN upper(pos) END AS status
FROM ({SILVER_RESULTS_SQL})
"""
