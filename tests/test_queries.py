"""Every job with a reference statement matches DuckDB on the small and the odd tables.

The odd tables hold nulls, repeated rows and repeated keys in every column the jobs read."""

import pytest

from podium.plans import analytics, medallion, messages, quality, refinement
from podium.streaming import jobs as streams
from tests.support import data_dir, duck_rows, rows

BATCH = [
    (medallion.gold_avg_stats_tables, medallion.GOLD_AVG_STATS_SQL),
    (medallion.curate_gold_avg_stats, medallion.GOLD_AVG_STATS_SQL),
    (medallion.refine_bio_silver, medallion.SILVER_BIO_ZONE_SQL),
    (medallion.refine_results_silver, medallion.SILVER_RESULTS_ZONE_SQL),
    (medallion.silver_rerun_idempotent, medallion.SILVER_BIO_ZONE_SQL),
    (medallion.bronze_row_counts, medallion.BRONZE_ROW_COUNTS_SQL),
    (medallion.results_enriched_wide, medallion.RESULTS_ENRICHED_WIDE_SQL),
    (medallion.clean_text_bio, medallion.CLEAN_TEXT_BIO_SQL),
    (refinement.clean_text_documents, refinement.CLEAN_TEXT_DOCUMENTS_SQL),
    (refinement.dedupe_clean_documents, refinement.DEDUPE_CLEAN_DOCUMENTS_SQL),
    (refinement.weight_midpoint, refinement.WEIGHT_MIDPOINT_SQL),
    (refinement.valid_measures_job, refinement.VALID_MEASURES_SQL),
    (refinement.parse_born_date, refinement.PARSE_BORN_DATE_SQL),
    (refinement.cast_measures_double, refinement.CAST_MEASURES_DOUBLE_SQL),
    (refinement.dedupe_results_rows, refinement.DEDUPE_RESULTS_ROWS_SQL),
    (refinement.prepare_bio_dimension, refinement.PREPARE_BIO_DIMENSION_SQL),
    (refinement.bio_key_conflicts, refinement.BIO_KEY_CONFLICTS_SQL),
    (refinement.edition_id_repair, refinement.EDITION_ID_REPAIR_SQL),
    (refinement.pos_status_parse, refinement.POS_STATUS_PARSE_SQL),
    (analytics.medal_table_by_edition, analytics.MEDAL_TABLE_BY_EDITION_SQL),
    (analytics.medal_table_all_time, analytics.MEDAL_TABLE_ALL_TIME_SQL),
    (analytics.match_unlinked_results, analytics.MATCH_UNLINKED_RESULTS_SQL),
    (analytics.top_medalists, analytics.TOP_MEDALISTS_SQL),
    (analytics.top_medalists_per_sport, analytics.TOP_MEDALISTS_PER_SPORT_SQL),
    (analytics.athlete_career_summary, analytics.ATHLETE_CAREER_SUMMARY_SQL),
    (analytics.participation_by_sex_edition, analytics.PARTICIPATION_BY_SEX_EDITION_SQL),
    (analytics.age_at_games_by_sport, analytics.AGE_AT_GAMES_BY_SPORT_SQL),
    (analytics.distinct_athletes_per_group, analytics.DISTINCT_ATHLETES_PER_GROUP_SQL),
    (analytics.gold_stats_rollup, analytics.GOLD_STATS_ROLLUP_SQL),
    (analytics.orphan_results, analytics.ORPHAN_RESULTS_SQL),
    (analytics.entry_country_mismatch, analytics.ENTRY_COUNTRY_MISMATCH_SQL),
    (analytics.athlete_country_switchers, analytics.ATHLETE_COUNTRY_SWITCHERS_SQL),
    (analytics.event_field_sizes, analytics.EVENT_FIELD_SIZES_SQL),
    (analytics.stats_by_athlete_noc_batch, analytics.STATS_BY_ATHLETE_NOC_BATCH_SQL),
    (analytics.events_by_segment, analytics.EVENTS_BY_SEGMENT_SQL),
    (analytics.weight_from_height_fit, analytics.WEIGHT_FROM_HEIGHT_FIT_SQL),
    (analytics.impute_missing_weight, analytics.IMPUTE_MISSING_WEIGHT_SQL),
    (quality.bio_column_profile, quality.BIO_COLUMN_PROFILE_SQL),
    (quality.weight_form_profile, quality.WEIGHT_FORM_PROFILE_SQL),
    (quality.medal_pos_consistency, quality.MEDAL_POS_CONSISTENCY_SQL),
    (messages.decode_result_messages, messages.DECODE_RESULT_MESSAGES_SQL),
    (messages.message_schema_drift, messages.MESSAGE_SCHEMA_DRIFT_SQL),
    (messages.message_roundtrip, messages.MESSAGE_ROUNDTRIP_SQL),
    (messages.dedupe_redelivered_messages, messages.DEDUPE_REDELIVERED_MESSAGES_SQL),
    (messages.decode_events_props, messages.DECODE_EVENTS_PROPS_SQL),
    (messages.message_lateness_report, messages.MESSAGE_LATENESS_REPORT_SQL),
]

STREAMS = [
    (streams.stream_avg_stats, streams.STREAM_AVG_STATS_SQL),
    (streams.stream_stats_upsert_table, streams.STREAM_AVG_STATS_SQL),
    (streams.stream_stats_by_entry_noc, streams.STREAM_STATS_BY_ENTRY_NOC_SQL),
    (streams.stream_events_by_segment, analytics.EVENTS_BY_SEGMENT_SQL),
    (streams.stream_hourly_message_counts, streams.STREAM_HOURLY_MESSAGE_COUNTS_SQL),
    (streams.stream_live_medal_table, streams.STREAM_LIVE_MEDAL_TABLE_SQL),
    (streams.stream_decode_quarantine, streams.STREAM_DECODE_QUARANTINE_SQL),
    (streams.stream_messages_to_bronze, streams.STREAM_MESSAGES_TO_BRONZE_SQL),
    (streams.stream_silver_results, streams.STREAM_SILVER_RESULTS_SQL),
]


def _check(spark, fn, sql, folder):
    d = data_dir(folder)
    df = fn(spark, d)
    cols, expected = duck_rows(d, sql)
    assert [c for c in df.columns if c not in ("timestamp", "calculation_timestamp")] == cols
    assert rows(df) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", BATCH, ids=[f.__name__ for f, _ in BATCH])
def test_batch_job_matches_reference_sql(spark, fn, sql, folder):
    _check(spark, fn, sql, folder)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", STREAMS, ids=[f.__name__ for f, _ in STREAMS])
def test_stream_job_matches_reference_sql(spark, fn, sql, folder):
    _check(spark, fn, sql, folder)


def _components_by_union_find(path):
    """Teammate components computed in plain Python from the results file."""
    import pandas as pd

    from podium.schemas import PLACEHOLDER_ATHLETE_ID

    df = pd.read_parquet(path, columns=["athlete_id", "result_id", "country_noc", "isTeamSport"])
    df = df[df["athlete_id"].notna() & (df["athlete_id"] != PLACEHOLDER_ATHLETE_ID)]
    parent = {int(a): int(a) for a in df["athlete_id"].unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_in_group = {}
    for a, r, noc, team in df.itertuples(index=False):
        noc = None if noc is None else noc.lower().strip(" ")
        team = None if team is None else team.lower().strip(" ")
        if pd.isna(r) or noc is None or team not in ("true", "1"):
            continue
        other = first_in_group.setdefault((int(r), noc), int(a))
        ra, rb = find(int(a)), find(other)
        parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for a in parent:
        members.setdefault(find(a), []).append(a)
    return sorted((a, min(m), len(m)) for m in members.values() for a in m)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_teammate_components_match_union_find(spark, folder):
    d = data_dir(folder)
    got = sorted(tuple(r) for r in analytics.teammate_components(spark, d).collect())
    assert got == _components_by_union_find(f"{d}/athlete_event_results.parquet")
