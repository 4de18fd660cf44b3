"""Reports over the silver tables: medal tables, rankings, careers, participation, country
checks and approximate counts.

Joins of results with biographies pre-aggregate the result side per athlete first wherever
the report only needs counts, which keeps the placeholder athlete (a tenth of all rows) from
becoming one hot join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.dates import edition_season, edition_year, parse_compact_date
from podium.functions.numbers import finite_decimal
from podium.operators.cleaning import prepare_dimension, refine
from podium.operators.ranking import competition_rank
from podium.operators.stats import paired_stats
from podium.plans.medallion import SILVER_BIO_SQL, SILVER_RESULTS_SQL, finite_decimal_sql, silver_bio, silver_results
from podium.plans.refinement import PREPARE_BIO_DIMENSION_SQL, compact_date_sql
from podium.schemas import GOLD_KEYS, MEDALS, PLACEHOLDER_ATHLETE_ID
from podium.sources.tables import read_table


def _medal_rows(results: DataFrame) -> DataFrame:
    return results.filter(F.col("medal").isin(MEDALS) & F.col("result_id").isNotNull())


def _count_medal(kind: str) -> F.Column:
    return F.count(F.when(F.col("medal") == kind, F.lit(1))).alias(kind)


def medal_table_by_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries per edition ranked by gold, then silver, then bronze (team medals once)."""
    medals = _medal_rows(silver_results(spark, tables_dir)).select("edition", "result_id", "country_noc", "medal").distinct()
    table = medals.groupBy("edition", "country_noc").agg(_count_medal("gold"), _count_medal("silver"), _count_medal("bronze"))
    table = table.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))
    ranked = competition_rank(table, ["edition"], ["gold", "silver", "bronze"])
    return ranked.select("edition", "country_noc", "gold", "silver", "bronze", "total", "rank")


def _athlete_medals(results: DataFrame) -> DataFrame:
    return (
        _medal_rows(results)
        .filter(F.col("athlete_id").isNotNull())
        .select("athlete_id", "result_id", "medal")
        .distinct()
    )


def top_medalists(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Athletes with the most medals over all editions: the k best and any tied with the k-th."""
    per = _athlete_medals(silver_results(spark, tables_dir)).groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("medals"), _count_medal("gold")
    )
    ranked = competition_rank(per, [], ["medals", "gold"], top=k)
    return ranked.select("athlete_id", "medals", "gold", "rank")


def top_medalists_per_sport(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per sport, the k athletes with the most medals, ties at the k-th place kept."""
    res = silver_results(spark, tables_dir).filter(
        F.col("sport").isNotNull() & F.col("athlete_id").isNotNull() & (F.col("athlete_id") != PLACEHOLDER_ATHLETE_ID)
    )
    medals = _medal_rows(res).select("sport", "athlete_id", "result_id", "medal").distinct()
    per = medals.groupBy("sport", "athlete_id").agg(_count_medal("gold"), _count_medal("silver"), _count_medal("bronze"))
    per = per.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze")).filter(F.col("total") >= 1)
    ranked = competition_rank(per, ["sport"], ["total", "gold"], top=k)
    return ranked.select("sport", "athlete_id", "gold", "silver", "bronze", "total", "rank")


def athlete_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One career line per athlete: results, editions, first and last year, sports, medals."""
    res = silver_results(spark, tables_dir).filter(F.col("athlete_id").isNotNull())
    year = edition_year("edition")

    def medal_count(kind: str) -> F.Column:
        return F.countDistinct(F.when(F.col("medal") == kind, F.col("result_id"))).alias(kind)

    return res.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.countDistinct("edition").alias("n_editions"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.countDistinct("sport").alias("n_sports"),
        medal_count("gold"),
        medal_count("silver"),
        medal_count("bronze"),
    )


def participation_by_sex_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct athletes and distinct result rows per (edition, sex) over results x biographies.

    Silver rows are already distinct, so pairing each result row with the distinct
    (athlete, sex) values of its biography rows counts every result row once per sex. Result
    rows are counted per (athlete, edition) before the join.
    """
    per = silver_results(spark, tables_dir).groupBy("athlete_id", "edition").agg(F.count(F.lit(1)).alias("__n"))
    sexes = silver_bio(spark, tables_dir).select("athlete_id", "sex").distinct()
    pairs = per.join(sexes, on="athlete_id", how="inner")
    counts = pairs.groupBy("edition", "sex").agg(
        F.countDistinct("athlete_id").alias("n_athletes"), F.sum("__n").alias("n_results")
    )
    return counts.select("edition", edition_year("edition").alias("year"), "sex", "n_athletes", "n_results")


def age_at_games_by_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average age at the games per sport and season (edition year minus birth year)."""
    res = silver_results(spark, tables_dir).select(
        "athlete_id", "sport", edition_season("edition").alias("season"), edition_year("edition").alias("year")
    ).filter(F.col("year").isNotNull())
    per = res.groupBy("athlete_id", "sport", "season", "year").agg(F.count(F.lit(1)).alias("__n"))
    births = silver_bio(spark, tables_dir).select(
        "athlete_id", F.year(parse_compact_date("born")).alias("birth_year")
    ).filter(F.col("birth_year").isNotNull())
    pairs = per.join(births, on="athlete_id", how="inner").withColumn("age", (F.col("year") - F.col("birth_year")).cast("int"))
    return pairs.groupBy("sport", "season").agg(
        (F.sum(F.col("age") * F.col("__n")) / F.sum("__n")).alias("avg_age"),
        F.sum("__n").alias("n_pairs"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def _pairs_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-aggregated pairs: (athlete, sport, medal, country) result counts x biography rows."""
    per = silver_results(spark, tables_dir).groupBy("athlete_id", "sport", "medal", "country_noc").agg(
        F.count(F.lit(1)).alias("__n")
    )
    dim = silver_bio(spark, tables_dir).select(
        "athlete_id", "sex", finite_decimal("height").alias("height"), F.col("weight").cast("double").alias("weight")
    )
    return per.join(dim, on="athlete_id", how="inner")


def distinct_athletes_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct athletes next to joined-row counts per gold group."""
    pairs = _pairs_per_group(spark, tables_dir)
    return pairs.groupBy(*GOLD_KEYS).agg(
        F.countDistinct("athlete_id").alias("n_athletes"), F.sum("__n").alias("n_rows")
    )


def gold_stats_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold statistics with subtotals per sport-medal-sex, sport-medal, sport and overall.

    ``level`` counts the rolled-up columns (0 = full group, 4 = overall); it tells a subtotal
    apart from a group whose key is null. The overall row exists even without joined rows.
    """
    pairs = _pairs_per_group(spark, tables_dir)
    n = F.col("__n")
    sums = [
        F.sum(F.col("height") * n).alias("__sh"),
        F.sum(F.when(F.col("height").isNotNull(), n)).alias("__ch"),
        F.sum(F.col("weight") * n).alias("__sw"),
        F.sum(F.when(F.col("weight").isNotNull(), n)).alias("__cw"),
        F.sum(n).alias("__rows"),
    ]
    rolled = pairs.rollup(*GOLD_KEYS).agg(*sums, F.grouping_id().alias("__gid")).filter(F.col("__gid") != 15)
    level = (
        F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).when(F.col("__gid") == 3, 2).when(F.col("__gid") == 7, 3)
    )
    rolled = rolled.select(level.cast("int").alias("level"), *GOLD_KEYS, *[c for c in ["__sh", "__ch", "__sw", "__cw", "__rows"]])
    overall = pairs.agg(*sums).select(
        F.lit(4).alias("level"), *[F.lit(None).cast("string").alias(k) for k in GOLD_KEYS], "__sh", "__ch", "__sw", "__cw", "__rows"
    )
    out = rolled.unionByName(overall)
    return out.select(
        "level",
        *GOLD_KEYS,
        (F.col("__sh") / F.col("__ch")).alias("avg_height"),
        (F.col("__sw") / F.col("__cw")).alias("avg_weight"),
        F.coalesce(F.col("__rows"), F.lit(0)).cast("long").alias("row_count"),
    )


def orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete ids in the results with no biography row, with their result rows and editions."""
    per = silver_results(spark, tables_dir).filter(F.col("athlete_id").isNotNull()).groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("edition").alias("n_editions")
    )
    ids = silver_bio(spark, tables_dir).select("athlete_id").filter(F.col("athlete_id").isNotNull()).distinct()
    return per.join(ids, on="athlete_id", how="left_anti")


def match_unlinked(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Result rows without a biography, with the only athlete of their name and country, if there is one.

    Names are compared without surrounding white space; null or empty names and null countries match
    nothing. ``n_candidates`` counts the athletes of that name and country; namesakes are never guessed.
    The rows are matched by their distinct names, so a name that many rows share is joined once.
    """

    def name(c: str) -> F.Column:
        return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")

    ids = bio.select("athlete_id").filter(F.col("athlete_id").isNotNull()).distinct()
    linked = results.select("athlete_id").distinct().join(ids, "athlete_id", "left_semi").withColumn("__linked", F.lit(True))
    unlinked = results.join(linked, "athlete_id", "left").filter(F.col("__linked").isNull()).withColumn("__name", name("athlete"))
    people = bio.filter(F.col("athlete_id").isNotNull()).select(name("name").alias("__name"), "country_noc", "athlete_id").filter("__name <> ''").distinct()
    candidates = people.groupBy("__name", "country_noc").agg(F.count(F.lit(1)).alias("n_candidates"), F.min("athlete_id").alias("__only"))
    found = unlinked.join(candidates, ["__name", "country_noc"], "left")
    single = F.when(F.col("n_candidates") == 1, F.col("__only")).alias("matched_athlete_id")
    return found.select(*results.columns, single, F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"))


def match_unlinked_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver result rows that the gold join drops, matched to biographies by name and country."""
    return match_unlinked(silver_results(spark, tables_dir), silver_bio(spark, tables_dir))


def medal_table_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medals per country over all editions (team medals once), with the first and last year of one."""
    year = edition_year("edition")
    medals = _medal_rows(silver_results(spark, tables_dir)).groupBy("result_id", "country_noc", "medal").agg(F.min(year).alias("first"), F.max(year).alias("last"))
    return medals.groupBy("country_noc").agg(
        _count_medal("gold"), _count_medal("silver"), _count_medal("bronze"), F.count(F.lit(1)).alias("total"),
        F.min("first").alias("first_year"), F.max("last").alias("last_year"),
    )


def entry_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows whose entry country differs from the athlete's biography country."""
    per = silver_results(spark, tables_dir).filter(F.col("country_noc").isNotNull()).groupBy(
        "athlete_id", F.col("country_noc").alias("entry_noc")
    ).agg(F.count(F.lit(1)).alias("__n"))
    bio = silver_bio(spark, tables_dir).select("athlete_id", F.col("country_noc").alias("bio_noc")).filter(
        F.col("bio_noc").isNotNull()
    )
    pairs = per.join(bio, on="athlete_id", how="inner").filter(F.col("entry_noc") != F.col("bio_noc"))
    return pairs.groupBy("athlete_id", "entry_noc", "bio_noc").agg(F.sum("__n").alias("n_rows"))


def athlete_country_switchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes who entered for more than one country across their results.

    Codes are first counted per (athlete, code); the per-athlete list then holds at most one
    entry per country, so it stays small whatever the number of results.
    """
    per = (
        silver_results(spark, tables_dir)
        .filter(F.col("athlete_id").isNotNull() & F.col("country_noc").isNotNull())
        .groupBy("athlete_id", "country_noc")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    out = per.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.sort_array(F.collect_list("country_noc")).alias("countries"),
        F.sum("__n").alias("n_results"),
    )
    return out.filter(F.col("n_countries") >= 2)


def event_field_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each event result's field: entries, known athletes, countries, team flag."""
    res = silver_results(spark, tables_dir).filter(F.col("result_id").isNotNull())
    aid = F.col("athlete_id")
    return res.groupBy("result_id").agg(
        F.min("edition").alias("edition"),
        F.min("sport").alias("sport"),
        F.min("event").alias("event"),
        F.count(F.lit(1)).alias("n_entries"),
        F.countDistinct(F.when(aid != PLACEHOLDER_ATHLETE_ID, aid)).alias("n_known_athletes"),
        F.count(F.when(aid == PLACEHOLDER_ATHLETE_ID, F.lit(1))).alias("n_unidentified"),
        F.countDistinct("country_noc").alias("n_countries"),
        F.max(F.col("isTeamSport") == "true").alias("is_team"),
        F.count(F.when(F.col("medal").isin(MEDALS), F.lit(1))).alias("n_medal_rows"),
    )


def distinct_estimate(col: str, lg_k: int = 14) -> F.Column:
    """Distinct count estimated by a HyperLogLog sketch of 2**lg_k registers (Apache DataSketches).

    The sketch keeps exact hash lists while a group is small and switches to registers as it
    grows, so small groups are counted exactly and large ones within about 1% (lg_k=14), in at
    most 16 KB of state per group. Sketches merge map-side, so one pass over the data suffices.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_athletes_by_sport(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct athletes per (sport, edition) with fixed-size sketches."""
    res = silver_results(spark, tables_dir).filter(F.col("athlete_id").isNotNull())
    return res.groupBy("sport", "edition").agg(
        distinct_estimate("athlete_id", lg_k).alias("approx_athletes"), F.count(F.lit(1)).alias("n_rows")
    )


def approx_height_quantiles_by_sport(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of height per sport over distinct
    (sport, athlete, height) of athletes who competed in it (rank error at most n/accuracy)."""
    res = read_table(spark, tables_dir, "athlete_event_results").select("sport", "athlete_id").distinct()
    dim = prepare_dimension(read_table(spark, tables_dir, "athlete_bio")).select("athlete_id", "height").distinct()
    triples = res.join(dim, on="athlete_id", how="inner")
    q = F.percentile_approx("height", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return triples.groupBy("sport").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "sport", "n", F.col("__q")[0].alias("p50_height"), F.col("__q")[1].alias("p90_height")
    )


def stats_by_athlete_noc_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the streaming statistics: raw results x prepared dimension, grouped by
    sport, medal, sex and the biography's country."""
    res = read_table(spark, tables_dir, "athlete_event_results").select("athlete_id", "sport", "medal")
    dim = prepare_dimension(read_table(spark, tables_dir, "athlete_bio"))
    return paired_stats(
        res,
        dim,
        on="athlete_id",
        keys=["sport", "medal", "sex", "athlete_country_noc"],
        means={"avg_height": "height", "avg_weight": "weight"},
        count_as="athlete_count",
    )


def events_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and their mean value per customer market segment.

    Events are summed per user before the join, so the join moves one row per user instead
    of one per event.
    """
    per_user = read_table(spark, tables_dir, "events").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("value").alias("__s"), F.count("value").alias("__c")
    )
    cust = read_table(spark, tables_dir, "customer").select(
        F.col("c_custkey").alias("user_id"), "c_mktsegment"
    )
    joined = per_user.join(cust, on="user_id", how="inner")
    return joined.groupBy("c_mktsegment").agg(
        F.sum("__n").alias("n_events"), (F.sum("__s") / F.sum("__c")).alias("avg_value")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_SR = f"sr AS ({SILVER_RESULTS_SQL})"
_SB = f"sb AS ({SILVER_BIO_SQL})"
_MEDAL = "medal IN ('gold', 'silver', 'bronze') AND result_id IS NOT NULL"
_YEAR = "CASE WHEN regexp_matches(edition, '^[0-9]{4}') THEN CAST(substr(edition, 1, 4) AS INTEGER) END"

MEDAL_TABLE_BY_EDITION_SQL = f"""
WITH {_SR}, m AS (SELECT DISTINCT edition, result_id, country_noc, medal FROM sr WHERE {_MEDAL}),
t AS (SELECT edition, country_noc, count(*) FILTER (WHERE medal = 'gold') AS gold,
        count(*) FILTER (WHERE medal = 'silver') AS silver, count(*) FILTER (WHERE medal = 'bronze') AS bronze
      FROM m GROUP BY edition, country_noc)
SELECT edition, country_noc, gold, silver, bronze, gold + silver + bronze AS total,
  CAST(rank() OVER (PARTITION BY edition ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS rank
FROM t
"""

MEDAL_TABLE_ALL_TIME_SQL = f"""
WITH {_SR}, m AS (SELECT result_id, country_noc, medal, min({_YEAR}) AS a, max({_YEAR}) AS z FROM sr WHERE {_MEDAL} GROUP BY ALL)
SELECT country_noc, count(*) FILTER (WHERE medal = 'gold') AS gold, count(*) FILTER (WHERE medal = 'silver') AS silver,
  count(*) FILTER (WHERE medal = 'bronze') AS bronze, count(*) AS total, min(a) AS first_year, max(z) AS last_year
FROM m GROUP BY country_noc
"""

TOP_MEDALISTS_SQL = f"""
WITH {_SR}, m AS (SELECT DISTINCT athlete_id, result_id, medal FROM sr WHERE {_MEDAL} AND athlete_id IS NOT NULL),
p AS (SELECT athlete_id, count(*) AS medals, count(*) FILTER (WHERE medal = 'gold') AS gold FROM m GROUP BY athlete_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY medals DESC, gold DESC) AS INTEGER) AS rank FROM p)
SELECT athlete_id, medals, gold, rank FROM r WHERE rank <= 10
"""

TOP_MEDALISTS_PER_SPORT_SQL = f"""
WITH {_SR}, m AS (SELECT DISTINCT sport, athlete_id, result_id, medal FROM sr
  WHERE {_MEDAL} AND athlete_id IS NOT NULL AND sport IS NOT NULL AND athlete_id <> 1000),
p AS (SELECT sport, athlete_id, count(*) FILTER (WHERE medal = 'gold') AS gold,
        count(*) FILTER (WHERE medal = 'silver') AS silver, count(*) FILTER (WHERE medal = 'bronze') AS bronze,
        count(*) AS total FROM m GROUP BY sport, athlete_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY sport ORDER BY total DESC, gold DESC) AS INTEGER) AS rank FROM p)
SELECT sport, athlete_id, gold, silver, bronze, total, rank FROM r WHERE rank <= 3 AND total >= 1
"""

ATHLETE_CAREER_SUMMARY_SQL = f"""
WITH {_SR}
SELECT athlete_id, count(*) AS n_results, count(DISTINCT edition) AS n_editions,
  min({_YEAR}) AS first_year, max({_YEAR}) AS last_year, count(DISTINCT sport) AS n_sports,
  count(DISTINCT CASE WHEN medal = 'gold' THEN result_id END) AS gold,
  count(DISTINCT CASE WHEN medal = 'silver' THEN result_id END) AS silver,
  count(DISTINCT CASE WHEN medal = 'bronze' THEN result_id END) AS bronze
FROM sr WHERE athlete_id IS NOT NULL GROUP BY athlete_id
"""

PARTICIPATION_BY_SEX_EDITION_SQL = f"""
WITH {_SR}, {_SB}, p AS (SELECT sr.*, sb.sex FROM sr JOIN sb ON sr.athlete_id = sb.athlete_id)
SELECT edition, any_value({_YEAR}) AS year, sex, count(DISTINCT athlete_id) AS n_athletes,
  count(DISTINCT (edition, edition_id, country_noc, sport, event, result_id, athlete, athlete_id, pos, medal, "isTeamSport")) AS n_results
FROM p GROUP BY edition, sex
"""

AGE_AT_GAMES_BY_SPORT_SQL = f"""
WITH {_SR}, {_SB},
p AS (SELECT sr.sport, CASE WHEN contains(lower(sr.edition), 'summer') THEN 'summer'
                            WHEN contains(lower(sr.edition), 'winter') THEN 'winter' END AS season,
        CAST({_YEAR.replace('edition', 'sr.edition')} - year({compact_date_sql('sb.born')}) AS INTEGER) AS age
      FROM sr JOIN sb ON sr.athlete_id = sb.athlete_id)
SELECT sport, season, avg(age) AS avg_age, count(*) AS n_pairs, min(age) AS min_age, max(age) AS max_age
FROM p WHERE age IS NOT NULL GROUP BY sport, season
"""

_PAIRS = f"""WITH {_SR}, {_SB}, p AS (SELECT sr.sport, sr.medal, sb.sex, sr.country_noc, sr.athlete_id,
  {finite_decimal_sql('sb.height')} AS height, sb.weight FROM sr JOIN sb ON sr.athlete_id = sb.athlete_id)"""

DISTINCT_ATHLETES_PER_GROUP_SQL = f"""
{_PAIRS}
SELECT sport, medal, sex, country_noc, count(DISTINCT athlete_id) AS n_athletes, count(*) AS n_rows
FROM p GROUP BY sport, medal, sex, country_noc
"""

GOLD_STATS_ROLLUP_SQL = f"""
{_PAIRS}
SELECT 0 AS level, sport, medal, sex, country_noc, avg(height) AS avg_height, avg(weight) AS avg_weight, count(*) AS row_count
FROM p GROUP BY sport, medal, sex, country_noc
UNION ALL SELECT 1, sport, medal, sex, NULL, avg(height), avg(weight), count(*) FROM p GROUP BY sport, medal, sex
UNION ALL SELECT 2, sport, medal, NULL, NULL, avg(height), avg(weight), count(*) FROM p GROUP BY sport, medal
UNION ALL SELECT 3, sport, NULL, NULL, NULL, avg(height), avg(weight), count(*) FROM p GROUP BY sport
UNION ALL SELECT 4, NULL, NULL, NULL, NULL, avg(height), avg(weight), count(*) FROM p
"""

ORPHAN_RESULTS_SQL = f"""
WITH {_SR}, {_SB}
SELECT athlete_id, count(*) AS n_rows, count(DISTINCT edition) AS n_editions FROM sr
WHERE athlete_id IS NOT NULL AND athlete_id NOT IN (SELECT athlete_id FROM sb WHERE athlete_id IS NOT NULL)
GROUP BY athlete_id
"""

_TRIMMED = "regexp_replace({}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"
MATCH_UNLINKED_RESULTS_SQL = f"""
WITH {_SR}, {_SB}, c AS (SELECT {_TRIMMED.format('name')} AS n, country_noc AS noc, count(DISTINCT athlete_id) AS k, min(athlete_id) AS only_id
  FROM sb WHERE athlete_id IS NOT NULL AND {_TRIMMED.format('name')} <> '' GROUP BY 1, 2)
SELECT sr.*, CASE WHEN k = 1 THEN only_id END AS matched_athlete_id, coalesce(k, 0) AS n_candidates
FROM sr LEFT JOIN c ON {_TRIMMED.format('sr.athlete')} = c.n AND sr.country_noc = c.noc
WHERE sr.athlete_id IS NULL OR sr.athlete_id NOT IN (SELECT athlete_id FROM sb WHERE athlete_id IS NOT NULL)
"""

ENTRY_COUNTRY_MISMATCH_SQL = f"""
WITH {_SR}, {_SB}
SELECT sr.athlete_id, sr.country_noc AS entry_noc, sb.country_noc AS bio_noc, count(*) AS n_rows
FROM sr JOIN sb ON sr.athlete_id = sb.athlete_id
WHERE sr.country_noc IS NOT NULL AND sb.country_noc IS NOT NULL AND sr.country_noc <> sb.country_noc
GROUP BY sr.athlete_id, sr.country_noc, sb.country_noc
"""

ATHLETE_COUNTRY_SWITCHERS_SQL = f"""
WITH {_SR}
SELECT athlete_id, count(DISTINCT country_noc) AS n_countries, list_sort(list_distinct(list(country_noc))) AS countries,
  count(*) AS n_results
FROM sr WHERE athlete_id IS NOT NULL AND country_noc IS NOT NULL GROUP BY athlete_id HAVING count(DISTINCT country_noc) >= 2
"""

EVENT_FIELD_SIZES_SQL = f"""
WITH {_SR}
SELECT result_id, min(edition) AS edition, min(sport) AS sport, min(event) AS event, count(*) AS n_entries,
  count(DISTINCT CASE WHEN athlete_id <> 1000 THEN athlete_id END) AS n_known_athletes,
  count(*) FILTER (WHERE athlete_id = 1000) AS n_unidentified, count(DISTINCT country_noc) AS n_countries,
  bool_or("isTeamSport" = 'true') AS is_team,
  count(*) FILTER (WHERE medal IN ('gold', 'silver', 'bronze')) AS n_medal_rows
FROM sr WHERE result_id IS NOT NULL GROUP BY result_id
"""

APPROX_DISTINCT_ATHLETES_BY_SPORT_SQL = f"""
WITH {_SR}
SELECT sport, edition, count(DISTINCT athlete_id) AS approx_athletes, count(*) AS n_rows
FROM sr WHERE athlete_id IS NOT NULL GROUP BY sport, edition
"""

STATS_BY_ATHLETE_NOC_BATCH_SQL = f"""
WITH d AS ({PREPARE_BIO_DIMENSION_SQL})
SELECT r.sport, r.medal, d.sex, d.athlete_country_noc, avg(d.height) AS avg_height, avg(d.weight) AS avg_weight,
  count(*) AS athlete_count
FROM athlete_event_results r JOIN d ON r.athlete_id = d.athlete_id
GROUP BY r.sport, r.medal, d.sex, d.athlete_country_noc
"""

EVENTS_BY_SEGMENT_SQL = """
SELECT c.c_mktsegment, count(*) AS n_events, avg(e.value) AS avg_value
FROM events e JOIN customer c ON e.user_id = c.c_custkey GROUP BY c.c_mktsegment
"""


# ---------------------------------------------------------------- graph and model jobs


def teammate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes grouped into components linked by shared team entries.

    A team entry is a (result_id, country_noc) with isTeamSport 'true' or '1'; the
    unidentified-member placeholder is not a node. Nodes and links depend only on distinct
    (athlete, result, country, team flag) values of the silver rows, so the four columns are
    cleaned and made distinct once, before the iterations, instead of the whole silver table.
    """
    from podium.operators.graph import connected_components
    from podium.workspace import cut_lineage

    cols = ["athlete_id", "result_id", "country_noc", "isTeamSport"]
    res = refine(read_table(spark, tables_dir, "athlete_event_results").select(*cols)).filter(
        F.col("athlete_id").isNotNull() & (F.col("athlete_id") != PLACEHOLDER_ATHLETE_ID)
    )
    res = cut_lineage(res)
    nodes = res.select(F.col("athlete_id").alias("node")).distinct()
    team = res.filter(
        F.col("result_id").isNotNull() & F.col("country_noc").isNotNull() & F.col("isTeamSport").isin("true", "1")
    ).select(F.col("athlete_id").alias("node"), F.struct("result_id", "country_noc").alias("group"))
    comps = connected_components(nodes, team)
    return comps.select(F.col("node").alias("athlete_id"), "component_id", "component_size")


def _training_rows(bio: DataFrame) -> DataFrame:
    h = finite_decimal("height")
    return bio.select("sex", h.alias("x"), F.col("weight").alias("y")).filter(
        (F.col("x") > 0) & F.col("y").isNotNull() & (F.col("y") > 0)
    )


def weight_from_height_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sex, the least-squares line of silver weight on height (for imputing weights)."""
    from podium.operators.regression import fit_line

    return fit_line(_training_rows(silver_bio(spark, tables_dir)), "sex", "x", "y")


def impute_missing_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver biographies with missing weights filled from height by the per-sex line.

    The fit has one row per sex value; it is broadcast only after its size is checked.
    """
    from podium.operators.joins import bounded_broadcast, null_safe_join
    from podium.operators.regression import fit_line

    bio = silver_bio(spark, tables_dir)
    fit = fit_line(_training_rows(bio), "sex", "x", "y").select("sex", "slope", "intercept")
    fit = bounded_broadcast(fit, 10_000)
    joined = null_safe_join(bio, fit, ["sex"], how="left")
    h = finite_decimal("height")
    fill = F.col("weight").isNull() & (h > 0) & F.col("slope").isNotNull()
    cols = [c for c in bio.columns]
    return joined.select(
        *[F.when(fill, F.col("intercept") + F.col("slope") * h).otherwise(F.col("weight")).alias(c) if c == "weight" else F.col(c) for c in cols],
        F.coalesce(fill, F.lit(False)).alias("weight_imputed"),
    )


_TRAIN = f"""t AS (SELECT sex, {finite_decimal_sql('height')} AS x, weight AS y FROM sb)"""

WEIGHT_FROM_HEIGHT_FIT_SQL = f"""
WITH {_SB}, {_TRAIN}, f AS (SELECT * FROM t WHERE x > 0 AND y IS NOT NULL AND y > 0)
SELECT sex, count(*) AS n,
  CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
  CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM f GROUP BY sex
"""

IMPUTE_MISSING_WEIGHT_SQL = f"""
WITH {_SB}, {_TRAIN}, f AS (SELECT sex, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
  FROM t WHERE x > 0 AND y IS NOT NULL AND y > 0 GROUP BY sex),
j AS (SELECT sb.*, f.slope, f.intercept, {finite_decimal_sql('sb.height')} AS h FROM sb LEFT JOIN f ON sb.sex IS NOT DISTINCT FROM f.sex)
SELECT athlete_id, name, sex, born, height,
  CASE WHEN weight IS NULL AND h > 0 AND slope IS NOT NULL THEN intercept + slope * h ELSE weight END AS weight,
  country, country_noc, description, special_notes,
  coalesce(weight IS NULL AND h > 0 AND slope IS NOT NULL, false) AS weight_imputed
FROM j
"""
