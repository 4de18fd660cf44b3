"""The landing -> bronze -> silver -> gold chain.

* land:   landed CSV files -> bronze zone with the canonical schema
* refine: bronze -> silver (text cleaned, weight repaired, identical rows once)
* curate: silver results joined to silver biographies -> gold averages per group

Each step reads its input zone by path and fully replaces its output zone, so steps can run as
separate applications and a rerun gives the same zones. Zones are plain Parquet folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.numbers import finite_decimal
from podium.operators.cleaning import clean_text, refine
from podium.operators.joins import enrich
from podium.operators.stats import paired_stats
from podium.schemas import GOLD_KEYS, TABLE_SCHEMAS
from podium.sources.landing import parse_landed
from podium.sources.tables import read_table, table_path, write_zone
from podium.workspace import new_run_folder

BIO = "athlete_bio"
RESULTS = "athlete_event_results"


# ---------------------------------------------------------------- steps


def land(files: DataFrame, table_name: str, bronze_path: str, source: str | None = None) -> DataFrame:
    """Parse the landed CSV files of ``table_name`` into its bronze zone and read it back.

    ``source`` names where ``files`` was read from; a bronze path equal to it is refused.
    """
    schema = TABLE_SCHEMAS[table_name]
    rows = parse_landed(files, table_name, schema).select(*schema.fieldNames())
    return write_zone(rows, bronze_path, source=source)


def refine_zone(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Refine a bronze zone into a silver zone and read it back; refuses ``silver == bronze``."""
    return write_zone(refine(spark.read.parquet(bronze_path)), silver_path, source=bronze_path)


def gold_stats(silver_results: DataFrame, silver_bio: DataFrame) -> DataFrame:
    """Gold averages per (sport, medal, sex, entry country_noc) over results x biographies.

    Height is the biography text read as a finite number; weight is the silver double. The
    result side is pre-aggregated per athlete and group before the join (see ``paired_stats``).
    """
    dim = silver_bio.select(
        "athlete_id",
        "sex",
        finite_decimal("height").alias("height"),
        F.col("weight").cast("double").alias("weight"),
    )
    stats = paired_stats(
        silver_results.select("athlete_id", "sport", "medal", "country_noc"),
        dim,
        on="athlete_id",
        keys=GOLD_KEYS,
        means={"avg_height": "height", "avg_weight": "weight"},
        stamp_as="timestamp",
    )
    return stats.select("sport", "medal", "sex", "country_noc", "avg_height", "avg_weight", "timestamp")


def curate(spark: SparkSession, silver_results_path: str, silver_bio_path: str, gold_path: str) -> DataFrame:
    """Silver zones -> gold zone (replaced), read back."""
    results = spark.read.parquet(silver_results_path)
    bio = spark.read.parquet(silver_bio_path)
    return write_zone(gold_stats(results, bio), gold_path)


def batch_run(spark: SparkSession, files: DataFrame, root: str, validate: bool = True) -> DataFrame:
    """Run land -> refine -> curate for both tables under ``root`` and return the gold zone.

    Steps run in order and hand over only by path; an exception in any step stops the chain.
    With ``validate`` the bronze zones are checked against the canonical schemas first.
    """
    from podium.plans.quality import assert_schema_ok

    bronze = {t: f"{root}/bronze/{t}" for t in (BIO, RESULTS)}
    silver = {t: f"{root}/silver/{t}" for t in (BIO, RESULTS)}
    for t in (BIO, RESULTS):
        land(files, t, bronze[t])
    if validate:
        for t in (BIO, RESULTS):
            assert_schema_ok(spark.read.parquet(bronze[t]), t)
    for t in (BIO, RESULTS):
        refine_zone(spark, bronze[t], silver[t])
    return curate(spark, silver[RESULTS], silver[BIO], f"{root}/gold/avg_stats")


# ---------------------------------------------------------------- jobs over the exported tables


def silver_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver biographies derived from the exported table (not written)."""
    return refine(read_table(spark, tables_dir, BIO))


def silver_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver event results derived from the exported table (not written)."""
    return refine(read_table(spark, tables_dir, RESULTS))


def gold_avg_stats_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: gold statistics straight from the exported tables taken as the bronze zone."""
    return gold_stats(silver_results(spark, tables_dir), silver_bio(spark, tables_dir))


def refine_bio_silver(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the silver biography zone from the exported biographies and read it back."""
    out = work_dir or new_run_folder(spark, "silver")
    return refine_zone(spark, f"{tables_dir.rstrip('/')}/{BIO}.parquet", f"{out}/{BIO}")


def refine_results_silver(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the silver results zone from the exported results and read it back."""
    out = work_dir or new_run_folder(spark, "silver")
    return refine_zone(spark, f"{tables_dir.rstrip('/')}/{RESULTS}.parquet", f"{out}/{RESULTS}")


def curate_gold_avg_stats(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Refine both tables into silver zones, then curate the gold zone and read it back."""
    root = work_dir or new_run_folder(spark, "gold")
    refine_bio_silver(spark, tables_dir, f"{root}/silver")
    refine_results_silver(spark, tables_dir, f"{root}/silver")
    return curate(spark, f"{root}/silver/{RESULTS}", f"{root}/silver/{BIO}", f"{root}/gold/avg_stats")


def land_bio_csv(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landed biography CSV files -> bronze biography zone (canonical schema), read back."""
    root = work_dir or new_run_folder(spark, "bronze")
    source = table_path(tables_dir, "landing_csv")
    return land(read_table(spark, tables_dir, "landing_csv"), BIO, f"{root}/{BIO}", source=source)


def land_results_csv(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landed result CSV files -> bronze results zone (canonical schema), read back."""
    root = work_dir or new_run_folder(spark, "bronze")
    source = table_path(tables_dir, "landing_csv")
    return land(read_table(spark, tables_dir, "landing_csv"), RESULTS, f"{root}/{RESULTS}", source=source)


def medallion_batch_run(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The whole chain from the landed CSV files to the gold zone."""
    root = work_dir or new_run_folder(spark, "medallion")
    return batch_run(spark, read_table(spark, tables_dir, "landing_csv"), root)


def silver_rerun_idempotent(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Refine the silver biography zone a second time; the second zone equals the first."""
    root = work_dir or new_run_folder(spark, "silver-rerun")
    refine_bio_silver(spark, tables_dir, f"{root}/first")
    return refine_zone(spark, f"{root}/first/{BIO}", f"{root}/second/{BIO}")


def bronze_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table in the bronze and silver zones, as a load metric."""
    parts = []
    for t in (BIO, RESULTS):
        bronze = read_table(spark, tables_dir, t)
        parts.append(bronze.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), F.lit("bronze").alias("zone"), "n_rows"))
        parts.append(refine(bronze).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), F.lit("silver").alias("zone"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def results_enriched_wide(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Silver results with their athletes' silver biographies attached (written, read back)."""
    root = work_dir or new_run_folder(spark, "enriched")
    wide = enriched_pairs(silver_results(spark, tables_dir), silver_bio(spark, tables_dir))
    return write_zone(wide, f"{root}/results_enriched")


def enriched_pairs(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Every (result row, biography row) pair of equal athlete_id; the biography's NOC becomes
    ``bio_country_noc`` so ``country_noc`` stays the entry country."""
    return enrich(results, bio, on="athlete_id", rename={"country_noc": "bio_country_noc"})


def clean_text_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of the biographies lower-cased and stripped of U+0020 spaces."""
    return clean_text(read_table(spark, tables_dir, BIO))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Plain-SQL statements of what the jobs above return, over the exported tables registered as
# views under their table names. Tests run them in DuckDB and compare with the Spark result.


def _clean(c: str) -> str:
    return f"trim(lower({c}))"


_W = _clean("weight")
SILVER_BIO_SQL = f"""
SELECT DISTINCT athlete_id, {_clean('name')} AS name, {_clean('sex')} AS sex, {_clean('born')} AS born,
  {_clean('height')} AS height,
  CASE WHEN regexp_full_match({_W}, '[0-9]+-[0-9]+')
         THEN (CAST(regexp_extract({_W}, '^([0-9]+)-', 1) AS DOUBLE) + CAST(regexp_extract({_W}, '-([0-9]+)$', 1) AS DOUBLE)) / 2
       WHEN regexp_full_match({_W}, '[0-9]+\\.?[0-9]*') THEN CAST({_W} AS DOUBLE) END AS weight,
  {_clean('country')} AS country, {_clean('country_noc')} AS country_noc,
  {_clean('description')} AS description, {_clean('special_notes')} AS special_notes
FROM athlete_bio
"""

SILVER_RESULTS_SQL = f"""
SELECT DISTINCT {_clean('edition')} AS edition, edition_id, {_clean('country_noc')} AS country_noc,
  {_clean('sport')} AS sport, {_clean('event')} AS event, result_id, {_clean('athlete')} AS athlete,
  athlete_id, {_clean('pos')} AS pos, {_clean('medal')} AS medal, {_clean('"isTeamSport"')} AS "isTeamSport"
FROM athlete_event_results
"""


def finite_decimal_sql(c: str) -> str:
    s = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END"
    )


GOLD_AVG_STATS_SQL = f"""
WITH sb AS ({SILVER_BIO_SQL}), sr AS ({SILVER_RESULTS_SQL})
SELECT sr.sport, sr.medal, sb.sex, sr.country_noc,
  avg({finite_decimal_sql('sb.height')}) AS avg_height, avg(sb.weight) AS avg_weight,
  CAST(now() AS TIMESTAMP) AS "timestamp"
FROM sr JOIN sb ON sr.athlete_id = sb.athlete_id
GROUP BY sr.sport, sr.medal, sb.sex, sr.country_noc
"""

SILVER_BIO_ZONE_SQL = f"SELECT * FROM ({SILVER_BIO_SQL})"
SILVER_RESULTS_ZONE_SQL = f"SELECT * FROM ({SILVER_RESULTS_SQL})"

BRONZE_ROW_COUNTS_SQL = f"""
SELECT 'athlete_bio' AS table_name, 'bronze' AS zone, count(*) AS n_rows FROM athlete_bio
UNION ALL SELECT 'athlete_bio', 'silver', count(*) FROM ({SILVER_BIO_SQL})
UNION ALL SELECT 'athlete_event_results', 'bronze', count(*) FROM athlete_event_results
UNION ALL SELECT 'athlete_event_results', 'silver', count(*) FROM ({SILVER_RESULTS_SQL})
"""

RESULTS_ENRICHED_WIDE_SQL = f"""
WITH sb AS ({SILVER_BIO_SQL}), sr AS ({SILVER_RESULTS_SQL})
SELECT sr.athlete_id, sr.edition, sr.edition_id, sr.country_noc, sr.sport, sr.event, sr.result_id, sr.athlete,
  sr.pos, sr.medal, sr."isTeamSport", sb.name, sb.sex, sb.born, sb.height, sb.weight, sb.country,
  sb.country_noc AS bio_country_noc, sb.description, sb.special_notes
FROM sr JOIN sb ON sr.athlete_id = sb.athlete_id
"""

CLEAN_TEXT_BIO_SQL = f"""
SELECT athlete_id, {_clean('name')} AS name, {_clean('sex')} AS sex, {_clean('born')} AS born,
  {_clean('height')} AS height, {_clean('weight')} AS weight, {_clean('country')} AS country,
  {_clean('country_noc')} AS country_noc, {_clean('description')} AS description,
  {_clean('special_notes')} AS special_notes
FROM athlete_bio
"""
