"""Round trips and laws stated by the jobs."""

from pyspark.sql import functions as F

from podium.functions.codec import decode_json
from podium.plans import messages
from podium.schemas import EVENTS_SCHEMA, RESULTS_SCHEMA, STREAM_STATS_SCHEMA
from podium.streaming import jobs
from pyspark.sql import types as T
from tests.support import data_dir, rows


def test_encode_events_decodes_back(spark):
    d = data_dir("odd")
    enc = messages.encode_events(spark, d)
    back = enc.select(decode_json(F.col("value"), EVENTS_SCHEMA).alias("r")).select("r.*")
    assert rows(back) == rows(spark.read.parquet(f"{d}/events.parquet"))
    assert enc.filter(F.col("value").contains(":null")).count() == 0


def test_replayed_messages_decode_to_the_table(spark):
    d = data_dir("odd")
    msgs = messages.replay_results_to_messages(spark, d)
    back = msgs.select(decode_json(F.col("value"), RESULTS_SCHEMA).alias("r")).select("r.*")
    assert rows(back) == rows(spark.read.parquet(f"{d}/athlete_event_results.parquet"))


def test_published_messages_decode_to_snapshots(spark, scratch):
    d = data_dir("sf0.001")
    run = jobs._stats_job(spark, d, scratch)
    schema = T.StructType([*STREAM_STATS_SCHEMA.fields, T.StructField("epoch_id", T.LongType())])
    decoded = run.topic.read(spark).select(decode_json(F.col("value"), schema).alias("r")).select("r.*")
    snaps = run.table.read(spark)
    cols = [*STREAM_STATS_SCHEMA.fieldNames(), "epoch_id"]
    assert rows(decoded.select(*cols), drop=()) == rows(snaps.select(*cols), drop=())
    last = decoded.agg(F.max("epoch_id")).first()[0]
    final = decoded.filter(F.col("epoch_id") == last).drop("epoch_id")
    assert rows(final, drop=()) == rows(run.final().select(*STREAM_STATS_SCHEMA.fieldNames()), drop=())


def test_silver_stream_equals_batch_refine_of_decoded_rows(spark):
    from podium.operators.cleaning import refine

    d = data_dir("odd")
    decoded = messages.decode_result_messages(spark, d).drop("partition", "offset")
    nonempty = decoded.filter(F.greatest(*[F.col(c).isNotNull() for c in RESULTS_SCHEMA.fieldNames()]))
    assert rows(jobs.stream_silver_results(spark, d)) == rows(refine(nonempty))


def test_orphans_account_for_rows_lost_in_the_gold_join(spark):
    from podium.plans.analytics import orphan_results
    from podium.plans.medallion import silver_bio, silver_results

    d = data_dir("odd")
    res = silver_results(spark, d).filter(F.col("athlete_id").isNotNull())
    ids = silver_bio(spark, d).select("athlete_id").distinct()
    lost = res.join(ids, "athlete_id", "left_anti").count()
    assert orphan_results(spark, d).agg(F.sum("n_rows")).first()[0] == lost


def test_rollup_levels_sum_to_total(spark):
    from podium.plans.analytics import gold_stats_rollup

    out = gold_stats_rollup(spark, data_dir("odd"))
    per_level = {r.level: r.s for r in out.groupBy("level").agg(F.sum("row_count").alias("s")).collect()}
    assert len(set(per_level.values())) == 1 and set(per_level) == {0, 1, 2, 3, 4}
