"""Corpus operators against brute force on small made-up texts, odd rows included."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from podium.llm import bpe, contamination, licenses, neardup, neighbours, quality, repeats, secrets, sharding, toxicity, training
from podium.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, id string, key string"


def made_up(n, words, seed=1):
    r = random.Random(seed)
    known = ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(200)]
    return [" ".join(r.choices(known, k=words)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Texts with near copies, repeats, nulls, empties, a long text and columns with clashing names."""
    base = made_up(12, 60)
    near = [base[0] + " extra", base[0].replace(" ", "\n", 3), base[1] + " one two", base[2]]
    texts = base + near + [None, "", "  ", "word", "word", "é" * 150, " ".join(made_up(3, 3000, 2)), base[3][:200] + " x " + base[4][:200]]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA), dict(enumerate(texts))


def test_suffix_array_sorts_all_suffixes():
    r = np.random.default_rng(0)
    for _ in range(200):
        text = r.integers(97, 97 + r.integers(1, 5), r.integers(1, 60)).astype(np.uint8)
        assert suffix_array(text, 1000).tolist() == sorted(range(len(text)), key=lambda i: text.tobytes()[i:])


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeats_equal_a_scan_of_all_windows(spark, odd, crowded):
    docs, texts = odd
    seen, wanted = set(), {}
    for i, t in texts.items():
        b = (t or "").encode()
        cut = set()
        for k in range(len(b) - 99):
            if b[k : k + 100] in seen:
                cut.update(range(k, k + 100))
            seen.add(b[k : k + 100])
        wanted[i] = bytes(c for k, c in enumerate(b) if k not in cut)
    got = repeats.without_repeats(docs, crowded=crowded).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: bytes(r.kept) for r in got} == wanted


def test_near_duplicates_equal_all_pairs(spark, odd):
    docs, texts = odd
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set())
    label = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = neardup.near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in got} == {i: (label[i], len(sets[i]), label[i] == i) for i in texts}


def components_by_all_pairs(texts, size=2):
    sets = [{tuple(w[k : k + size]) for k in range(len(w) - size + 1)} for w in (t.split() for t in texts)]
    label = list(range(len(texts)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                label[y] = x
    return [find(i) for i in range(len(texts))]


@pytest.mark.parametrize("kind", ["edited", "shortened", "passage"])
def test_large_groups_about_the_threshold_lose_no_link(spark, kind):
    r = random.Random(21)
    base, other = made_up(1, 120, 22)[0].split(), made_up(1, 400, 23)[0].split()
    texts = []
    for _ in range(250):
        w = list(base)
        if kind == "edited":
            for _ in range(r.randint(0, 14)):
                w[r.randrange(len(w))] = r.choice(other)
        elif kind == "shortened":
            a = r.randint(0, 30)
            w = w[a : len(w) - r.randint(0, 30)]
        else:
            w += r.choices(other, k=r.randint(4, 50))
        texts.append(" ".join(w))
    got = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=2)
    assert [x.component_id for x in got.orderBy("doc_id").collect()] == components_by_all_pairs(texts)


def test_different_texts_under_one_id_are_all_kept(spark):
    a, b, c = made_up(3, 60, 12)
    rows = [(1, a), (2, a + " extra"), (2, b), (3, c), (3, c), (4, b), (None, a), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in neardup.without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (3, c), (None, a), (5, ""), (5, "")], key=str)


def test_nearest_vectors(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(300, 8)).astype(np.float32)
    x[40:60] = x[40]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    rows += [(900, None, "b"), (901, [0.0] * 8, "b"), (902, [float("nan")] + [1.0] * 7, "b"), (903, [None] * 8, "b"), (904, [1.0], "b"), (None, [1.0] * 8, "b")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")
    got = {}
    for row in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    scores = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    hits = [len(set(np.lexsort((np.arange(300), -scores[q]))[:10]) & set(found)) / 10 for q, found in got.items()]
    assert sorted(got) == list(range(0, 300, 20)) and np.mean(hits) >= 0.9


def test_one_very_long_vector_hides_no_others(spark):
    x = np.random.default_rng(9).normal(size=(3000, 32)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= 1000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    recall = np.mean([len(got[q] & {*np.argsort(-scores[q])[:20].tolist()}) / 20 for q in range(0, 3000, 50)])
    assert recall > 0.95, recall


def test_encoding_equals_the_library_and_shards_are_even(spark, odd):
    from tokenizers import Tokenizer

    docs, texts = odd
    whole = Tokenizer.from_file(bpe.default_tokenizer())
    for r in bpe.encode_documents(docs, bpe.default_tokenizer()).collect():
        ids = whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == whole.decode(ids, skip_special_tokens=False)
    rows = sharding.shard(docs, 3, range_bytes=2000).collect()
    assert len(rows) == docs.count()
    for k in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))


def test_edited_benchmark_items_are_found(spark, odd):
    docs, _ = odd
    items = made_up(6, 30, 9)
    edited = items[2].split()
    edited[7], edited[19] = "changed", "words"
    more = spark.createDataFrame([(100, "before " + items[1] + " after", "", ""), (101, "so " + " ".join(edited), "", "")], SCHEMA)
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    got = contamination.contaminated(docs.union(more), bench).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in got} == {(100, 1, 0), (101, 2, 2)}


def test_licence_notices(spark):
    texts = ["words.\nReleased under the MIT License.", "a\nThis work is licensed under the GNU General Public License, version 3.", "no license here", None, ""]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    assert {(r.doc_id, r.license) for r in licenses.license_notices(docs).collect()} == {(0, "MIT"), (1, "GPL-3.0")}


def test_standard_notices_meet_their_own_licence(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    lgpl = gpl.replace("program", "library").replace("GNU", "GNU Lesser").replace("version 2", "version 2.1")
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice."
    third = "\n\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate([mit, gpl, lgpl, bsd, bsd + third])], SCHEMA)
    found = {(r.doc_id, r.license) for r in licenses.license_notices(docs).collect()}
    assert found == {(0, "MIT"), (1, "GPL-2.0"), (2, "LGPL-2.1"), (3, "BSD-2-Clause"), (4, "BSD-3-Clause")}


def test_wrapped_notices_in_longer_paragraphs(spark):
    around = "Many other words stand in this paragraph, which is about the weather.", "It goes on for a while after the notice, too."
    wrapped = ["This work is licensed under the\nGNU General Public License, version 3.", "This work is licensed under the GNU General Public\r\n  License, version 3."]
    docs = spark.createDataFrame([(i, f"{around[0]} {t} {around[1]}", "x", "y") for i, t in enumerate(wrapped)] + [(2, wrapped[1], "x", "y")], SCHEMA)
    assert {(r.doc_id, r.license) for r in licenses.license_notices(docs).collect()} == {(0, "GPL-3.0"), (1, "GPL-3.0"), (2, "GPL-3.0")}


def test_secrets_are_masked_and_other_numbers_stay(spark):
    # made-up credentials for the test
    r = random.Random(4)
    rows = []
    for i in range(60):
        key, card = "".join(r.choices("0123456789abcdef", k=40)), "".join(r.choices("0123456789", k=16))
        rows.append((i, f'word token = "{key}" and {card} end', key, card))
    docs = spark.createDataFrame([*rows, (60, None, "", ""), (61, "", "", "")], SCHEMA)
    masked = {m.doc_id: m for m in secrets.mask_secrets(docs, secrets.secret_findings(docs)).collect()}
    assert len(masked) == 62 and masked[60].text is None and masked[61].text == ""
    assert all(masked[i].text == f'word token = "{secrets.MASK}" and {card} end' for i, _, _, card in rows)


def test_assigned_values_of_any_form_are_masked(spark):
    # made-up credentials for the test
    r = random.Random(5)
    values = ['password = "P@ssw0rd!2024"', "pwd: S3cr3t.Pass.Word9", 'secret = "correcthorsebatterystaple"', "passwd=hé1!", "token='two words 7'"]
    rows = [(i, f'see token = "{r.getrandbits(160):040x}" and {r.randrange(10**15, 10**16)} end', "", "") for i in range(60)]
    docs = spark.createDataFrame([*rows, *[(100 + i, f"é word {v} word", "", "") for i, v in enumerate(values)]], SCHEMA)
    found = secrets.secret_findings(docs)
    masked = {m.doc_id: m.text for m in secrets.mask_secrets(docs, found).collect()}
    expected = ['password = "[secret]"', "pwd: [secret]", 'secret = "[secret]"', "passwd=[secret]", "token='[secret]'"]
    assert [masked[100 + i] for i in range(len(values))] == [f"é word {e} word" for e in expected]


def test_credentials_under_other_names_are_masked(spark):
    # made-up credentials for the test
    r = random.Random(6)
    names = ["Authorization: Bearer ", "AWS_SECRET_ACCESS_KEY=", "access_key = ", "private_key: ", "passphrase: "]
    rows = [(i, f"see {names[i % 5]}{r.getrandbits(160):040x} and {r.randrange(10**15, 10**16)} end", "", "") for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    masked = {m.doc_id: m.text for m in secrets.mask_secrets(docs, secrets.secret_findings(docs)).collect()}
    assert masked == {i: re.sub("[0-9a-f]{40}", "[secret]", text) for i, text, _, _ in rows}
    # Without harmless examples the known credentials are still masked, and nothing else.
    few = spark.createDataFrame([(1, f"access_key = {'a1' * 20} in build-2024-alpha", "", "")], SCHEMA)
    assert secrets.mask_secrets(few, secrets.secret_findings(few)).first().text == "access_key = [secret] in build-2024-alpha"
    labels = spark.createDataFrame([("a1" * 20, "seen "), ("a1" * 20, "sha1: "), ("4111111111111111", "card "), ("a1" * 20, "Bearer ")], "value string, before string")
    assert [x[0] for x in labels.select(secrets.known_label(F.col("value"), F.col("before"))).collect()] == [None, 0, 0, 1]


def test_passwords_in_addresses_are_masked(spark):
    # made-up credentials for the test
    r = random.Random(7)
    rows = [(i, f"see token = {r.getrandbits(160):040x} and {r.randrange(10**15, 10**16)} end https://a.example/{r.getrandbits(64):016x}/x", "", "") for i in range(60)]
    address = "postgres://admin:Sup3rSecretPw9@db.host/x and https://host:8080/path and ftp://u:pw@h"
    docs = spark.createDataFrame([*rows, *[(100 + i, address, "", "") for i in range(5)]], SCHEMA)
    masked = {m.doc_id: m.text for m in secrets.mask_secrets(docs, secrets.secret_findings(docs)).collect()}
    assert masked[100] == "postgres://admin:[secret]@db.host/x and https://host:8080/path and ftp://u:[secret]@h"


def test_given_labels_train_the_forest(spark):
    # made-up identifiers for the test
    r = random.Random(8)
    values = ["".join(r.choices("ABCDEF0123456789", k=24)) if i % 2 else "".join(r.choices("0123456789_abc", k=14)) + "1" for i in range(120)]
    docs = spark.createDataFrame([(i, f"word {v} word", "", "") for i, v in enumerate(values)], SCHEMA)
    labels = spark.createDataFrame([(v, float(i % 2)) for i, v in enumerate(values) if i % 3], "value string, label double")
    got = {x.doc_id: x.secret for x in secrets.secret_findings(docs, labels=labels).collect()}
    held = [i for i in range(120) if not i % 3]
    assert np.mean([got[i] == bool(i % 2) for i in held]) > 0.95


def test_a_short_secret_leaves_other_words_alone(spark):
    # a made-up credential for the test
    docs = spark.createDataFrame([(1, "a cat, pwd=a", "", "")], SCHEMA)
    found = spark.createDataFrame([(1, 11, "a", True)], "doc_id long, start long, value string, secret boolean")
    assert secrets.mask_secrets(docs, found).first().text == "a cat, pwd=[secret]"


def test_documents_without_an_id_are_cleaned_too(spark, scratch):
    # made-up credentials for the test
    item, secret = made_up(1, 40, 11)[0], "a1b2" * 10
    bench = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/benchmark.parquet").limit(1)
    bench.withColumn("text", F.lit(item)).write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"before {item} after"), (None, f'token = "{secret}" end'), (3, "plain words")], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert {r.text for r in corpus_pipeline.mask_secrets(spark, kept, scratch).collect()} == {'token = "[secret]" end', "plain words"}


def test_classifiers_learn_and_take_empty_tables(spark):
    good, bad = made_up(60, 40, 5), [t.upper().replace(" ", "!! ") for t in made_up(60, 40, 6)]
    rows = [(i, t, float(i < 60)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([*rows, (200, None, None), (201, "", None)], "doc_id long, text string, label double")
    held = F.col("doc_id") % 4 == 0
    for part in (quality, toxicity):
        got = {r.doc_id: r.score for r in part.score(docs, part.train(docs.filter(~held))).collect()}
        assert len(got) == 122 and all(0 <= s <= 1 for s in got.values())
        if part is quality:
            assert np.mean([(got[i] > 0.5) == (y > 0) for i, _, y in rows if i % 4 == 0]) > 0.9
    none = docs.limit(0)
    assert quality.score(none, quality.train(none)).count() == 0
    assert repeats.without_repeats(none).count() == neardup.near_duplicates(none).count() == secrets.secret_findings(none).count() == 0


def test_classifiers_learn_from_every_part_of_the_labelled_texts(spark):
    good, bad = made_up(200, 40, 5), [t.upper().replace(" ", "!! ") for t in made_up(200, 40, 6)]
    docs = spark.createDataFrame([(i, t, float(i < 200)) for i, t in enumerate(good + bad)], "doc_id long, text string, label double")
    rows, n, parts = training.deal(docs, "label", "doc_id", "text", 100)
    seen = training.sum_of_parts(rows, lambda batches: np.array([sum(b.num_rows for b in batches), 1]))
    assert (n, parts, rows.rdd.getNumPartitions()) == (400, 4, 4) and list(seen) == [400, 4]
    assert sorted(r.text for r in rows.collect()) == sorted(good + bad)
    rows.unpersist()
    for part in (quality, toxicity):
        got = {r.doc_id: r.score for r in part.score(docs, part.train(docs, part_size=100)).collect()}
        assert np.mean([(got[i] >= (0.5 if part is quality else toxicity.THRESHOLD)) == (i < 200) for i in range(400)]) > 0.95


def test_labels_in_their_own_table_meet_texts_that_are_shuffled_once(spark, capsys):
    rows = [(i, t, float(i < 200)) for i, t in enumerate(made_up(400, 20, 7))]
    docs = spark.createDataFrame([*rows, (400, "without a label", None), (None, "without an id", 1.0)], "doc_id long, text string, label double")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large table of labels
    try:
        dealt, n, parts = training.deal(docs.drop("label"), "label", "doc_id", "text", 100, labels=docs.drop("text"))
        assert (n, parts, dealt.rdd.getNumPartitions()) == (400, 4, 4)
        assert sorted((r.text, r.label) for r in dealt.collect()) == sorted((t, y) for _, t, y in rows)
        capsys.readouterr()
        dealt.explain()
        plan = capsys.readouterr().out
        assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan
        dealt.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_sums_of_parts_keep_length_and_zeros(spark):
    rows = spark.range(8).repartition(4, "id")
    for size in (1, 8, 21):
        got = training.sum_of_parts(rows, lambda batches: np.append(np.zeros(size - 1), sum(b.num_rows for b in batches)))
        assert got.tolist() == [0] * (size - 1) + [8]
        assert training.sum_of_parts(rows, lambda batches: np.zeros(size)).tolist() == [0] * size


def test_a_worker_takes_little_memory_for_many_texts():
    column = pa.array(made_up(5000, 100, 9))
    batch = pa.RecordBatch.from_arrays([pa.array(range(5000)), column], ["id", "text"])
    assert batch.nbytes > 2 << 20
    for work in (lambda: list(neardup._signatures(5)(iter([batch]))), lambda: quality._encoded(column.slice(0, 2000))):
        tracemalloc.start()
        work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 48 << 20
