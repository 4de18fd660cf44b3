"""Streaming runs over message folders written here: trigger splits, restarts, replays."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from podium.plans.analytics import stats_by_athlete_noc_batch
from podium.schemas import BIO_SCHEMA, MESSAGE_SCHEMA, STREAM_STATS_SCHEMA
from podium.sources.messages import open_message_stream
from podium.streaming.jobs import StatsRun, database_dimension, dedupe_stream, silver_stream, statistics_application, stream_decode_quarantine
from podium.streaming.sinks import EpochTable, JdbcTable, Publication, UpsertTable, fan_out
from podium.streaming.stats import live_statistics, run_to_end, start, stats_stream
from tests.support import data_dir, rows


def dim(spark):
    return spark.createDataFrame(
        [(1, "a", "m", None, 180.0, 80.0, "x", "AAA"), (1, "a", "m", None, 170.0, 70.0, "x", "BBB"), (2, "b", "f", None, 160.0, 55.0, "y", "CCC")],
        "athlete_id bigint, name string, sex string, born date, height double, weight double, country string, athlete_country_noc string",
    )


def message_rows(n=60):
    base = dt.datetime(2026, 7, 24)
    out = []
    for i in range(n):
        # made-up result rows for the test; some ids have no biography, one payload is broken
        row = {"sport": ["Judo", "Rowing"][i % 2], "medal": [None, "Gold"][i % 3 == 0], "athlete_id": [1, 2, 3, None][i % 4], "country_noc": "ZZZ"}
        value = json.dumps({k: v for k, v in row.items() if v is not None}).encode() if i != 7 else b'{"sport": "Ju'
        out.append((None, value, "event-results-in", i % 3, i // 3, base + dt.timedelta(minutes=i), 0))
    return out


def write_topic(spark, folder, msgs, parts):
    size = (len(msgs) + parts - 1) // parts
    for k in range(parts):
        spark.createDataFrame(msgs[k * size : (k + 1) * size], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def stats_of(run):
    return rows(run.final())


def test_result_does_not_depend_on_trigger_split(spark, scratch):
    msgs = message_rows()
    finals = []
    for parts in (1, 4):
        root = tempfile.mkdtemp(prefix="run-split-", dir="/tmp")
        write_topic(spark, f"{root}/topic", msgs, parts)
        run = StatsRun(spark, f"{root}/stats")
        run.run(open_message_stream(spark, f"{root}/topic", max_files_per_trigger=1), dim(spark))
        assert run.table.read(spark).select("epoch_id").distinct().count() == parts
        finals.append(stats_of(run))
    assert finals[0] == finals[1]
    judo_gold_m = [r for r in finals[0] if r[0] == "Judo" and r[1] == "Gold" and r[2] == "m"]
    assert judo_gold_m  # joined rows of athlete 1 multiply by its two biography rows


def test_restart_resumes_and_idle_restart_emits_nothing(spark, scratch):
    msgs = message_rows()
    topic = f"{scratch}/topic"
    write_topic(spark, topic, msgs[:30], 1)
    run = StatsRun(spark, f"{scratch}/stats")
    run.run(open_message_stream(spark, topic), dim(spark))
    write_topic(spark, topic, msgs[30:], 1)
    run.run(open_message_stream(spark, topic), dim(spark))
    epochs = sorted(r[0] for r in run.table.read(spark).select("epoch_id").distinct().collect())
    run.run(open_message_stream(spark, topic), dim(spark))
    assert sorted(r[0] for r in run.table.read(spark).select("epoch_id").distinct().collect()) == epochs == [0, 1]
    whole = tempfile.mkdtemp(prefix="run-whole-", dir="/tmp")
    write_topic(spark, f"{whole}/topic", msgs, 1)
    ref = StatsRun(spark, f"{whole}/stats")
    ref.run(open_message_stream(spark, f"{whole}/topic"), dim(spark))
    assert stats_of(run) == stats_of(ref)


def test_snapshots_never_shrink_and_upsert_equals_complete(spark, scratch):
    msgs = message_rows()
    write_topic(spark, f"{scratch}/topic", msgs, 3)
    run = StatsRun(spark, f"{scratch}/a")
    run.run(open_message_stream(spark, f"{scratch}/topic", max_files_per_trigger=1), dim(spark))
    snaps = run.table.read(spark).collect()
    by_epoch = {}
    for r in snaps:
        by_epoch.setdefault(r["epoch_id"], {})[(r["sport"], r["medal"], r["sex"], r["athlete_country_noc"])] = r["athlete_count"]
    epochs = sorted(by_epoch)
    for a, b in zip(epochs, epochs[1:]):
        assert set(by_epoch[a]) <= set(by_epoch[b]) and all(by_epoch[b][k] >= v for k, v in by_epoch[a].items())
    up = StatsRun(spark, f"{scratch}/b", upsert=True)
    up.run(open_message_stream(spark, f"{scratch}/topic", max_files_per_trigger=1), dim(spark))
    assert stats_of(up) == stats_of(run)


def test_epoch_table_replay_replaces(spark, scratch):
    t = EpochTable(f"{scratch}/t")
    df = spark.createDataFrame([(1,), (2,)], "a int")
    t(df, 0)
    t(df, 1)
    t(df.limit(1), 1)
    assert sorted((r.epoch_id, r.a) for r in t.read(spark).collect()) == [(0, 1), (0, 2), (1, 1)]


def test_upsert_table_replay_is_idempotent(spark, scratch):
    u = UpsertTable(f"{scratch}/u", ["k"])
    u(spark.createDataFrame([("a", 1), (None, 2)], "k string, v int"), 0)
    u(spark.createDataFrame([("a", 5), ("b", 1)], "k string, v int"), 1)
    u(spark.createDataFrame([("a", 5), ("b", 1)], "k string, v int"), 1)
    u(spark.createDataFrame([(None, 9)], "k string, v int"), 2)
    assert sorted(map(tuple, u.current(spark).collect()), key=repr) == sorted([("a", 5), ("b", 1), (None, 9)], key=repr)


def derby(folder, table):
    return {"url": f"jdbc:derby:{folder}/db;create=true", "dbtable": table, "driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_a_replayed_epoch_replaces_its_rows_in_the_database(spark, scratch):
    sink = JdbcTable(derby(scratch, "STATS"), run_id=0)
    first, again = (spark.createDataFrame([(s, 3)], "sport string, n bigint") for s in ("judo", "golf"))
    sink(first, 0)
    sink(first, 1)
    sink(again, 1)
    assert sorted((r.epoch_id, r.sport) for r in sink.read(spark).collect()) == [(0, "judo"), (1, "golf")]
    # Rows without a commit, as a write that stopped leaves them, don't show.
    lost = first.selectExpr("sport", "n", "2L epoch_id", "0L run_id", "5L attempt")
    lost.write.format("jdbc").options(**derby(scratch, "STATS")).mode("append").save()
    assert [(r.epoch_id, r.sport) for r in sink.latest(spark).collect()] == [(1, "golf")]
    JdbcTable(derby(scratch, "STATS"), run_id=1)(first, 0)  # a new checkpoint starts again from epoch 0
    assert sink.read(spark).count() == 3


def test_an_athlete_added_between_triggers_joins_from_then_on(spark, scratch):
    # made-up athletes and messages for the test
    bio = derby(scratch, "BIO")

    def add(athlete_id):
        row = (athlete_id, "a", "m", "4April1949", "180", "80", "x", "AAA", None, None)
        spark.createDataFrame([row], BIO_SCHEMA).write.format("jdbc").options(**bio).mode("append").save()

    add(1)
    write_topic(spark, f"{scratch}/topic", message_rows(), 3)
    counts = {}

    def sink(df, epoch):
        counts[epoch] = sum(r.athlete_count for r in df.collect())
        if epoch == 0:
            add(2)

    messages = open_message_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
    run_to_end(start(stats_stream(messages, database_dimension(spark, bio)), sink, f"{scratch}/checkpoint"))
    assert counts == {0: 5, 1: 15, 2: 25}


def test_the_whole_application_runs_and_resumes(spark, scratch):
    d = data_dir("sf0.001")
    bio, results = derby(scratch, "BIO"), derby(scratch, "RESULTS")
    for options, name in ((bio, "athlete_bio"), (results, "athlete_event_results")):
        spark.read.parquet(f"{d}/{name}.parquet").write.format("jdbc").options(**options).save()
    expected = rows(stats_by_athlete_noc_batch(spark, d))
    for _ in range(2):
        got = statistics_application(spark, bio, results, derby(scratch, "STATISTICS"), f"{scratch}/app", max_messages=1000)
        assert got.select("epoch_id").distinct().first()[0] > 0
        assert rows(got.select(*STREAM_STATS_SCHEMA.fieldNames())) == expected


def test_an_epoch_shows_in_all_sinks_or_in_none(spark, scratch):
    first, second = EpochTable(f"{scratch}/first"), EpochTable(f"{scratch}/second")
    df = spark.createDataFrame([(1,)], "a int")

    def broken(df, epoch):
        raise RuntimeError("stopped")

    both = Publication(f"{scratch}/log", first, second)
    assert both.latest(spark) is None
    both(df, 0)
    with pytest.raises(RuntimeError):
        Publication(f"{scratch}/log", first, broken)(df, 1)
    assert both.latest(spark) == 0
    both(df, 1)
    assert both.latest(spark) == 1 and first.latest(spark).count() == second.latest(spark).count() == 1


def test_fan_out_skips_empty_batches(spark, scratch):
    seen = []
    fan_out(lambda df, e: seen.append(e))(spark.createDataFrame([], "a int"), 0)
    fan_out(lambda df, e: seen.append(e))(spark.createDataFrame([(1,)], "a int"), 1)
    assert seen == [1]


def test_dedupe_and_silver_streams_hold_across_triggers(spark, scratch):
    msgs = message_rows()
    msgs = msgs + [(None, m[1], m[2], m[3], m[4] + 1000, m[5], 0) for m in msgs[:10]] + [(None, None, "event-results-in", 0, 5000, msgs[0][5], 0)]
    write_topic(spark, f"{scratch}/topic", msgs, 4)
    out = EpochTable(f"{scratch}/dedup")
    run_to_end(start(dedupe_stream(open_message_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)), fan_out(out), f"{scratch}/c1", mode="append"))
    values = [r.value for r in out.read(spark).collect()]
    assert len(values) == len(set(values)) == len({m[1] for m in msgs if m[1] is not None})
    silver = EpochTable(f"{scratch}/silver")
    run_to_end(start(silver_stream(open_message_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)), fan_out(silver), f"{scratch}/c2", mode="append"))
    got = silver.read(spark).drop("epoch_id")
    assert got.count() == got.distinct().count()
    assert got.filter(F.col("sport") == "judo").count() > 0


def test_a_table_of_many_parts_streams_like_one_file(spark, scratch):
    # made-up messages for the test
    values = ['{"sport": "judo"}', "k=v", None, '{"sport": "golf"} x']
    now = dt.datetime(2026, 8, 1)
    log = spark.createDataFrame([(None, v and bytearray(v.encode()), "t", 0, i, now, 0) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    log.repartition(3).write.parquet(f"{scratch}/parts/result_messages.parquet")
    assert sorted(r.offset for r in stream_decode_quarantine(spark, f"{scratch}/parts", f"{scratch}/a").collect()) == [1, 2, 3]
    log.limit(1).write.parquet(f"{scratch}/good/result_messages.parquet")
    assert stream_decode_quarantine(spark, f"{scratch}/good", f"{scratch}/b").collect() == []


def test_biographies_added_to_a_parquet_table_join_from_the_next_trigger_on(spark, scratch):
    write_topic(spark, f"{scratch}/topic", message_rows(), 2)
    dim(spark).filter("athlete_id = 1").coalesce(1).write.parquet(f"{scratch}/bio")

    def add_second(stats, epoch_id):
        if epoch_id == 0:
            dim(spark).filter("athlete_id = 2").coalesce(1).write.mode("append").parquet(f"{scratch}/bio")

    table = EpochTable(f"{scratch}/statistics")
    sink = fan_out(live_statistics(f"{scratch}/sums", lambda session: session.read.parquet(f"{scratch}/bio"), table, add_second))
    messages = open_message_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
    run_to_end(start(messages, sink, f"{scratch}/checkpoint", mode="append"))
    counts = {(r.epoch_id, r.sex): r.n for r in table.read(spark).groupBy("epoch_id", "sex").agg(F.sum("athlete_count").alias("n")).collect()}
    in_second_half = sum(i % 4 == 1 for i in range(30, 60))
    assert {k: n for k, n in counts.items() if k[1] == "f"} == {(1, "f"): in_second_half}
    assert counts[1, "m"] == 2 * sum(i % 4 == 0 for i in range(60))


def test_capped_stream_keeps_its_state_in_few_parts_and_the_same_statistics(spark, scratch):
    write_topic(spark, f"{scratch}/topic", message_rows(), 4)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    capped, plain = StatsRun(spark, f"{scratch}/capped"), StatsRun(spark, f"{scratch}/plain")
    query = capped.run(open_message_stream(spark, f"{scratch}/topic", max_files_per_trigger=1), dim(spark), few_messages=True)
    plain.run(open_message_stream(spark, f"{scratch}/topic"), dim(spark))
    assert {p.stateOperators[0].numShufflePartitions for p in query.recentProgress if p.numInputRows} == {2}
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
    assert stats_of(capped) == stats_of(plain)
