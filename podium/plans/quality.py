"""Data-quality reports: schema checks, landing quarantine, column profiles, form counts and
validation of medals against finishing positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.numbers import NUMBER_PATTERN, RANGE_PATTERN
from podium.functions.text import clean_string, is_blank
from podium.operators.cleaning import refine
from podium.plans.medallion import SILVER_RESULTS_SQL
from podium.schemas import MEDALS, TABLE_SCHEMAS
from podium.sources.landing import misfit_records
from podium.sources.tables import read_table, write_zone
from podium.workspace import new_run_folder

REPORT_SCHEMA = "table_name string, column_name string, expected_type string, actual_type string, status string"


def schema_report(schema: T.StructType, table_name: str) -> list[tuple]:
    """(table, column, expected type, actual type, status) for every canonical or present column."""
    expected = {f.name: f.dataType.simpleString() for f in TABLE_SCHEMAS[table_name].fields}
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    rows = []
    for name in [*expected, *[c for c in actual if c not in expected]]:
        e, a = expected.get(name), actual.get(name)
        status = "missing" if a is None else "extra" if e is None else "ok" if a == e else "type_mismatch"
        rows.append((table_name, name, e, a, status))
    return rows


def assert_schema_ok(df: DataFrame, table_name: str) -> None:
    """Stop the run when a zone does not match its canonical schema."""
    bad = [r for r in schema_report(df.schema, table_name) if r[4] != "ok"]
    if bad:
        raise ValueError(f"{table_name} does not match its canonical schema: {bad}")


def validate_bronze_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema check of both bronze zones (the exported tables). Only metadata is read."""
    rows = []
    for t in TABLE_SCHEMAS:
        rows.extend(schema_report(read_table(spark, tables_dir, t).schema, t))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def landing_csv_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landed CSV records whose field count differs from their header, written to a quarantine
    zone apart from bronze and read back."""
    root = work_dir or new_run_folder(spark, "quarantine")
    bad = misfit_records(read_table(spark, tables_dir, "landing_csv"))
    return write_zone(bad, f"{root}/landing_quarantine")


def bio_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per biography column: rows, nulls, blank texts, distinct values and longest text.

    The table is unpivoted to (column, value) and counted per distinct value first, so one
    shuffle serves every column and a value shared by most rows collapses map-side.
    """
    bio = read_table(spark, tables_dir, "athlete_bio")
    text_cols = [f.name for f in bio.schema.fields if isinstance(f.dataType, T.StringType)]
    long = bio.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in bio.columns
                ]
            )
        ).alias("cv")
    ).select("cv.column_name", "cv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("column_name").isin(text_cols)
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(is_text & is_blank("value"), F.col("n"))), F.lit(0)).alias("n_blank"),
        F.count("value").alias("n_distinct"),
        F.max(F.when(is_text, F.char_length("value"))).cast("int").alias("max_length"),
    )
    columns = spark.createDataFrame([(c,) for c in bio.columns], "column_name string")  # an empty table has columns, too
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_null", "n_blank", "n_distinct")]
    return columns.join(prof, "column_name", "left").select("column_name", *counts, "max_length")


def weight_form(col: F.Column) -> F.Column:
    """Written form of a weight text: 'range', 'number', 'missing' or 'other'."""
    return (
        F.when(col.isNull(), F.lit("missing"))
        .when(col.rlike(RANGE_PATTERN), F.lit("range"))
        .when(col.rlike(NUMBER_PATTERN), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def weight_form_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of biography weights by written form, raw and after text cleaning."""
    w = read_table(spark, tables_dir, "athlete_bio").select("weight")
    staged = w.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("stage"), weight_form(F.col("weight")).alias("form")),
                F.struct(F.lit("clean").alias("stage"), weight_form(clean_string("weight")).alias("form")),
            )
        ).alias("s")
    ).select("s.stage", "s.form")
    return staged.groupBy("stage", "form").agg(F.count(F.lit(1)).alias("n_rows"))


def medal_pos_flags(silver_results: DataFrame) -> DataFrame:
    """Silver rows whose medal contradicts their finishing position, with a reason."""
    medal, pos = F.col("medal"), F.col("pos")
    place = F.when(medal == "gold", F.lit("1")).when(medal == "silver", F.lit("2")).when(medal == "bronze", F.lit("3"))
    reason = (
        F.when(medal.isNull(), F.lit(None))
        .when(~medal.isin(MEDALS), F.lit("unknown_medal"))
        .when(pos.isNull() | ~((pos == place) | (pos == F.concat(F.lit("="), place))), F.lit("pos_mismatch"))
    )
    return silver_results.select("result_id", "athlete_id", "pos", "medal", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def medal_pos_consistency(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Validation report of medals against positions, written apart from silver, read back."""
    root = work_dir or new_run_folder(spark, "validation")
    flags = medal_pos_flags(refine(read_table(spark, tables_dir, "athlete_event_results")))
    return write_zone(flags, f"{root}/medal_pos_flags")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_PROFILE = """SELECT '{0}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {0} IS NULL) AS n_null,
  count(*) FILTER (WHERE {1} AND regexp_full_match(CAST({0} AS VARCHAR), '[\\s\\p{{Z}}]*')) AS n_blank,
  count(DISTINCT {0}) AS n_distinct, CAST(max(CASE WHEN {1} THEN length(CAST({0} AS VARCHAR)) END) AS INTEGER) AS max_length FROM athlete_bio"""
BIO_COLUMN_PROFILE_SQL = " UNION ALL ".join(_PROFILE.format(f.name, str(isinstance(f.dataType, T.StringType)).lower()) for f in TABLE_SCHEMAS["athlete_bio"].fields)

WEIGHT_FORM_PROFILE_SQL = """
SELECT stage, CASE WHEN w IS NULL THEN 'missing' WHEN regexp_full_match(w, '[0-9]+-[0-9]+') THEN 'range'
  WHEN regexp_full_match(w, '[0-9]+\\.?[0-9]*') THEN 'number' ELSE 'other' END AS form, count(*) AS n_rows
FROM (SELECT 'raw' AS stage, weight AS w FROM athlete_bio UNION ALL SELECT 'clean', trim(lower(weight)) FROM athlete_bio)
GROUP BY stage, form
"""

MEDAL_POS_CONSISTENCY_SQL = f"""
WITH sr AS ({SILVER_RESULTS_SQL}), p AS (SELECT *, CASE medal WHEN 'gold' THEN '1' WHEN 'silver' THEN '2' WHEN 'bronze' THEN '3' END AS place FROM sr)
SELECT result_id, athlete_id, pos, medal, CASE WHEN place IS NULL THEN 'unknown_medal' ELSE 'pos_mismatch' END AS reason
FROM p WHERE medal IS NOT NULL AND (place IS NULL OR pos IS NULL OR pos NOT IN (place, '=' || place))
"""
