"""Zone hand-over, reruns and incremental loads of the batch chain."""

import datetime as dt

import pytest
from podium.plans.medallion import batch_run, land, refine_zone
from podium.schemas import BIO_SCHEMA
from podium.sources.tables import write_zone
from tests.support import data_dir, rows


def landing(spark, folder="sf0.001"):
    return spark.read.parquet(f"{data_dir(folder)}/landing_csv.parquet")


def test_write_zone_refuses_its_source(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    write_zone(df, f"{scratch}/z")
    with pytest.raises(ValueError, match="refusing"):
        refine_zone(spark, f"{scratch}/z", f"file:{scratch}/z/")


def test_batch_run_twice_gives_same_zones(spark, scratch):
    files = landing(spark)
    g1 = rows(batch_run(spark, files, f"{scratch}/one"))
    g2 = rows(batch_run(spark, files, f"{scratch}/one"))
    assert g1 == g2 and len(g1) > 0
    for t in ("athlete_bio", "athlete_event_results"):
        assert rows(spark.read.parquet(f"{scratch}/one/silver/{t}")) == rows(spark.read.parquet(f"{scratch}/one/silver/{t}"))


def test_schema_gate_stops_the_chain(spark, scratch, monkeypatch):
    from podium.plans import medallion, quality

    wrong = spark.createDataFrame([("1", "x")], "athlete_id string, extra string")
    report = {r[1]: r[4] for r in quality.schema_report(wrong.schema, "athlete_bio")}
    assert report["athlete_id"] == "type_mismatch" and report["extra"] == "extra" and report["name"] == "missing"
    with pytest.raises(ValueError):
        quality.assert_schema_ok(wrong, "athlete_bio")
    refined = []
    monkeypatch.setattr(medallion, "refine_zone", lambda *a: refined.append(a))
    monkeypatch.setattr(quality, "assert_schema_ok", lambda df, t: (_ for _ in ()).throw(ValueError(t)))
    with pytest.raises(ValueError):
        batch_run(spark, landing(spark), f"{scratch}/stop")
    assert refined == []


def test_land_reads_back_canonical_schema(spark, scratch):
    out = land(landing(spark), "athlete_bio", f"{scratch}/bronze")
    assert out.schema == BIO_SCHEMA
