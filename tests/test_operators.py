"""Operators against brute-force versions on small frames built here, odd rows included."""

import itertools
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from podium.operators.cleaning import clean_text, conform, dedupe, refine, repair_weight
from podium.operators.graph import connected_components
from podium.operators.ranking import competition_rank
from podium.operators.regression import fit_line
from podium.plans.messages import late_messages
from podium.schemas import BIO_SCHEMA

import pytest


def test_clean_text_touches_only_strings(spark):
    df = spark.createDataFrame([(1, " A ", True, 2.5)], "id bigint, s string, b boolean, d double")
    out = clean_text(df)
    assert out.columns == df.columns and out.dtypes == df.dtypes
    assert out.first().asDict() == {"id": 1, "s": "a", "b": True, "d": 2.5}


def test_refine_merges_case_and_padding_copies(spark):
    rows = [(1, " Gold", "63-70"), (1, "gold ", "63-70"), (1, "GOLD", "63-70"), (2, None, None), (2, None, None), (1, "gold", "70")]
    df = spark.createDataFrame(rows, "athlete_id bigint, medal string, weight string")
    out = sorted(refine(df).collect(), key=lambda r: (r[0], str(r[1]), str(r[2])))
    assert [tuple(r) for r in out] == [(1, "gold", 66.5), (1, "gold", 70.0), (2, None, None)]
    assert refine(df).columns == ["athlete_id", "medal", "weight"]


def test_refine_is_idempotent(spark):
    rows = [(1, " Ab ", "63-70"), (2, "x", "n/a"), (3, None, "70.")]
    df = spark.createDataFrame(rows, "athlete_id bigint, name string, weight string")
    once = refine(df)
    assert sorted(map(tuple, refine(once).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    assert dict(refine(once).dtypes)["weight"] == "double"


def test_repair_weight_without_column_is_noop(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert repair_weight(df) is df


def test_dedupe_keeps_null_rows_once(spark):
    df = spark.createDataFrame([(None, None), (None, None), (1, None)], "a int, b string")
    assert dedupe(df).count() == 2


def test_conform_by_name_and_missing_column(spark):
    cols = [f.name for f in BIO_SCHEMA.fields]
    df = spark.createDataFrame([tuple(["7"] + ["x"] * (len(cols) - 1)) + ("extra",)], ", ".join(f"{c} string" for c in cols + ["more"]))
    out = conform(df.select(*reversed(df.columns)), BIO_SCHEMA)
    assert out.columns == cols and out.first()["athlete_id"] == 7
    with pytest.raises(ValueError, match="missing canonical columns: weight"):
        conform(df.drop("weight"), BIO_SCHEMA)


def brute_rank(rows, part, keys):
    out = {}
    for r in rows:
        better = sum(1 for o in rows if o[part] == r[part] and tuple(o[k] for k in keys) > tuple(r[k] for k in keys))
        out[r["id"]] = better + 1
    return out


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [{"id": i, "p": rnd.choice(["x", "y", None]), "a": rnd.randint(0, 3), "b": rnd.randint(0, 2)} for i in range(120)]
    df = spark.createDataFrame([(r["id"], r["p"], r["a"], r["b"]) for r in rows], "id int, p string, a int, b int")
    got = {r["id"]: r["rank"] for r in competition_rank(df, ["p"], ["a", "b"]).collect()}
    assert got == brute_rank(rows, "p", ["a", "b"])
    top = {r["id"] for r in competition_rank(df, ["p"], ["a", "b"], top=3).collect()}
    assert top == {i for i, k in brute_rank(rows, "p", ["a", "b"]).items() if k <= 3}


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(11)
    nodes = list(range(1, 60))
    memberships = [(rnd.choice(nodes), g) for g in range(25) for _ in range(rnd.randint(1, 4))]
    memberships += [(5, 100), (6, 100), (6, 101), (40, 101)]  # a chain through two groups
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for n, g in memberships:
        by_group[g].append(n)
    for members in by_group.values():
        for a, b in zip(members, members[1:]):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    expected = {n: (min(c), len(c)) for c in comp.values() for n in c}
    nd = spark.createDataFrame([(n,) for n in nodes], "node bigint")
    md = spark.createDataFrame(memberships, "node bigint, group int")
    got = {r["node"]: (r["component_id"], r["component_size"]) for r in connected_components(nd, md).collect()}
    assert got == expected


def test_fit_line_matches_numpy(spark):
    rnd = np.random.default_rng(5)
    x = rnd.uniform(150, 200, 50)
    y = 0.9 * x - 90 + rnd.normal(0, 3, 50)
    rows = [("m", float(a), float(b)) for a, b in zip(x, y)] + [("one", 170.0, 60.0), ("one", 170.0, 65.0), (None, 160.0, 50.0), (None, 180.0, 50.0)]
    out = {r["sex"]: r for r in fit_line(spark.createDataFrame(rows, "sex string, x double, y double"), "sex", "x", "y").collect()}
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    assert out["m"]["n"] == 50
    assert abs(out["m"]["slope"] - slope) < 1e-9 and abs(out["m"]["intercept"] - intercept) < 1e-6 and abs(out["m"]["r2"] - r2) < 1e-9
    assert out["one"]["slope"] is None and out["one"]["r2"] is None
    assert out[None]["slope"] == 0.0 and out[None]["r2"] is None


def test_late_messages_matches_brute_force(spark):
    import datetime as dt

    rnd = random.Random(2)
    base = dt.datetime(2026, 7, 24)
    rows = []
    for p in range(3):
        t = 0
        for off in range(300):
            t += rnd.randint(0, 50)
            late = rnd.random() < 0.1
            rows.append((p, off, base + dt.timedelta(seconds=t - (rnd.randint(1, 400) if late else 0))))
    df = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp")
    got = {(r[0], r[1]): r[3] for r in late_messages(df, block_size=16).collect()}
    expected = {}
    for p, off, ts in rows:
        prev = [t for q, o, t in rows if q == p and o < off]
        if prev and max(prev) > ts:
            expected[(p, off)] = int((max(prev) - ts).total_seconds() * 1_000_000)
    assert got == expected
