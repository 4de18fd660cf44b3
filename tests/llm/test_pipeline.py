"""The corpus pipeline from end to end, and each of its stages on odd documents."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from podium.llm import bpe, sharding


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_all_stages_in_turn(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    encoded = corpus_pipeline.run(spark, tables).collect()
    ids = [r.doc_id for r in encoded]
    assert 0 < len(ids) == len(set(ids)) < docs.count() and {*ids} <= {r.doc_id for r in docs.select("doc_id").collect()}
    whole = Tokenizer.from_file(bpe.default_tokenizer())
    for r in encoded:
        assert r.decoded == whole.decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False)
    items = [" ".join(r.text.lower().split()) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect() if r.text and len(r.text.split()) >= 8]
    assert not any(i in " ".join(r.decoded.split()) for i in items for r in encoded)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_each_stage_takes_odd_and_no_documents(spark, tables, name, stage):
    rows = [(1, None), (2, ""), (3, "word"), (3, "word"), (None, "other words here"), (4, "é " * 3000), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = stage(spark, docs, tables)
    assert got.count() <= len(rows)
    if name != "encoding":
        assert got.columns == docs.columns
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_shards_hold_every_document_once_and_equal_bytes(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    rows = sharding.shard(docs, 8).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()} and len(rows) == len(texts)
    held = [sum(r["size"] for r in rows if r.shard == k) for k in range(8)]
    assert max(held) - min(held) <= 2 * max(len(t) + 1 for t in texts.values())
