"""CSV splitting of landed file texts against Python's csv module on hand-written files."""

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import Observation
from pyspark.sql import types as T
from podium.plans.refinement import prepare_bio_dimension
from podium.schemas import LANDING_SCHEMA
from podium.sources.tables import write_zone
from tests.support import data_dir, rows

FILES = [
    # (file_name, table_name, content): invented records with the dirt landed files carry
    ("a.csv", "athlete_bio", '﻿athlete_id,height,weight,description\r\n1,180,70,"a, ""q"" x"\r\n2,,130-141,"line1\r\nline2"\r\n3,na,72.5,\r\n\r\n'),
    ("b.csv", "athlete_bio", "athlete_id,weight,height\n4,70,171\n5\nx7,60,150\n6,1,2,3\n\n"),
    ("c.csv", "athlete_event_results", "edition,edition_id,result_id,athlete_id,athlete\n1948 Winter Games,12,99999999999,1000,\"Tab\tName \"\n,,,,\n"),
]


def files_df(spark):
    now = dt.datetime(2026, 8, 1)
    return spark.createDataFrame([(f, t, c, now) for f, t, c in FILES], LANDING_SCHEMA)


def python_records(content):
    text = content[1:] if content.startswith("﻿") else content
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r and r != [""]]
    return recs[0], recs[1:]


def test_load_metrics_come_from_the_job_that_writes(spark, scratch, caplog):
    with caplog.at_level("INFO"):
        write_zone(spark.range(7), f"{scratch}/z")
        write_zone(spark.range(7).filter("id > 9"), f"{scratch}/none")
    assert [r.getMessage().split(" to ")[0] for r in caplog.records if r.name == "podium.sources.tables"] == ["wrote 7 rows", "wrote 0 rows"]
    kept = Observation()
    dim = prepare_bio_dimension(spark, data_dir("sf0.001"), kept)
    assert len(dim.collect()) == kept.get["rows"]
