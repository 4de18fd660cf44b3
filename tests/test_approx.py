"""Approximate jobs stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from podium.operators.cleaning import prepare_dimension
from podium.plans.analytics import approx_distinct_athletes_by_sport, approx_height_quantiles_by_sport, silver_results
from podium.streaming.jobs import stream_approx_distinct_athletes
from tests.support import data_dir


def test_approx_distinct_within_ten_percent(spark):
    d = data_dir("sf0.01")
    got = {(r.sport, r.edition): (r.approx_athletes, r.n_rows) for r in approx_distinct_athletes_by_sport(spark, d).collect()}
    exact = silver_results(spark, d).filter(F.col("athlete_id").isNotNull()).groupBy("sport", "edition").agg(
        F.countDistinct("athlete_id").alias("n"), F.count(F.lit(1)).alias("rows")
    )
    for r in exact.collect():
        approx, n_rows = got.pop((r.sport, r.edition))
        assert abs(approx - r.n) <= 0.1 * r.n and n_rows == r.rows
    assert got == {}


def test_stream_approx_distinct_within_ten_percent(spark):
    d = data_dir("sf0.01")
    from podium.plans.messages import decode_result_messages

    exact = decode_result_messages(spark, d).filter(F.col("athlete_id").isNotNull() & F.col("sport").isNotNull()).groupBy("sport").agg(F.countDistinct("athlete_id").alias("n"))
    got = {r.sport: r.approx_athletes for r in stream_approx_distinct_athletes(spark, d).collect()}
    for r in exact.collect():
        assert abs(got.pop(r.sport) - r.n) <= 0.1 * r.n
    assert got == {}


def test_height_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    res = spark.read.parquet(f"{d}/athlete_event_results.parquet").select("sport", "athlete_id")
    dim = prepare_dimension(spark.read.parquet(f"{d}/athlete_bio.parquet")).select("athlete_id", "height")
    triples = res.join(dim, "athlete_id").select("sport", "athlete_id", "height").distinct()
    heights = {}
    for r in triples.collect():
        heights.setdefault(r.sport, []).append(r.height)
    for r in approx_height_quantiles_by_sport(spark, d).collect():
        hs = sorted(heights.pop(r.sport))
        assert r.n == len(hs)
        for q, v in ((0.5, r.p50_height), (0.9, r.p90_height)):
            target = math.ceil(q * len(hs))
            ranks = [i + 1 for i, h in enumerate(hs) if h == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(hs) + 1e-9
    assert heights == {}
