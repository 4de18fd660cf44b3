"""Zones kept up to date file by file equal zones made anew from all rows."""

import datetime as dt
import re

import pytest
import pyarrow as pa
from pyspark.sql import DataFrameWriter
from podium.plans.incremental import MedallionStore, medallion_incremental_run
from podium.plans.medallion import BIO, RESULTS
from podium.schemas import BIO_SCHEMA, LANDING_SCHEMA, RESULTS_SCHEMA, TABLE_SCHEMAS
from podium.sources.tables import read_table
from tests.support import data_dir, rows


def test_log_entries_are_made_by_the_tasks_that_hold_the_files(spark, scratch):
    def entries(batches):
        from pyspark import TaskContext

        for b in batches:
            names = [f"{TaskContext.get().partitionId()}-{i}" for i in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(["r"] * len(names)), pa.array([0] * len(names))], ["file_name", "run", "step"])

    store = MedallionStore(spark, scratch)
    store._commit(spark.range(8, numPartitions=4).mapInArrow(entries, "file_name string, run string, step long"))
    assert {r.file_name.split("-")[0] for r in store.log().collect()} == {"0", "1", "2", "3"}
    assert len(store.log().inputFiles()) == 1


def test_landed_rows_complete_groups_with_null_keys_and_measures(spark, scratch):
    # made-up athletes and results for the test
    def result(athlete, sport):
        return ("1900", 1, None, sport, "race", 1, "x", athlete, "1", None, "false")

    bio = [(1, "a", None, None, None, "70", None, None, None, None), (2, "b", None, None, "180", None, None, None, None, None)]
    store = MedallionStore(spark, scratch)
    store.start(spark.createDataFrame(bio, BIO_SCHEMA), spark.createDataFrame([result(1, None), result(1, None), result(2, "polo"), result(3, "golf"), result(None, "polo")], RESULTS_SCHEMA))
    assert rows(store.gold()) == sorted([(None, None, None, None, None, 70.0), ("polo", None, None, None, 180.0, None)], key=repr)
    head = {t: ",".join(TABLE_SCHEMAS[t].fieldNames()) for t in (BIO, RESULTS)}
    landed = [
        ("r.csv", RESULTS, f"{head[RESULTS]}\n1900,1,,,race,1,x,2,1,,false\n1900,1,,,race,1,x,1,1,,false\n", dt.datetime(2026, 1, 1)),
        ("b.csv", BIO, f"{head[BIO]}\n3,c,,,160,60,,,,\n2,b,,,170,,,,,\n", dt.datetime(2026, 1, 1)),
    ]
    assert store.apply(spark.createDataFrame(landed, LANDING_SCHEMA)) == 2
    assert rows(store.gold()) == sorted([(None, None, None, None, 175.0, 70.0), ("polo", None, None, None, 175.0, None), ("golf", None, None, None, 160.0, 60.0)], key=repr)


def test_new_rows_and_changed_groups_are_evaluated_once(spark, scratch, monkeypatch):
    plans, write = {}, DataFrameWriter.parquet

    def planned_write(writer, path, *args, **kwargs):
        plans[re.sub(f"{scratch}/|/run=.*", "", path)] = writer._df._jdf.queryExecution().executedPlan().toString()
        return write(writer, path, *args, **kwargs)

    d = data_dir("sf0.001")
    store = MedallionStore(spark, scratch)
    store.start(*(read_table(spark, d, t) for t in (BIO, RESULTS)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the first plan shows reused shuffles
    try:
        with monkeypatch.context() as m:
            m.setattr(DataFrameWriter, "parquet", planned_write)
            store.apply(read_table(spark, d, "landing_csv"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(re.findall("FileScan parquet .*/bronze/athlete_event_results", plans["silver/athlete_event_results"])) == 1
    assert len(re.findall("FileScan parquet .*/silver/athlete_event_results", plans["gold"])) == 2
