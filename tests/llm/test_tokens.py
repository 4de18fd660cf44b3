"""Token files against the tokenizers library, and wavelet matrices against plain arrays."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from podium.llm import tokens
from podium.llm.wavelet import pack, unpack


@pytest.mark.parametrize("n,top", [(0, 1), (1, 1), (64, 2), (5000, 7), (9000, 50_257), (300, 1 << 20)])
def test_lookups_equal_those_in_a_plain_array(n, top):
    r = np.random.default_rng(n)
    x = r.zipf(1.3, n) % top
    m = unpack(pack(x))
    assert len(m) == n and (m.tokens() == x).all()
    at = r.integers(0, max(n, 1), 50 if n else 0)
    assert (m.access(at) == x[at]).all()
    for t in {*x[:20].tolist(), 3, top, 1 << 24}:
        assert m.occurrences(t).tolist() == np.flatnonzero(x == t).tolist() and m.rank(t) == (x == t).sum()
        assert m.rank(t, n // 3) == (x[: n // 3] == t).sum()


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


TEXTS = [
    "It's a test, isn't it?  Two  spaces\n\n and\ttabs \x1c\x85 end ", None, "", " ", "<|endoftext|> in a text", "é ß Привет 日本語 1234567 ᲀ",
    "word " * 3000, "'s 's!'s ' s", "same words", "a b　c \U0001f600‍", "x" * 5000,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_files_hold_what_the_library_gives(spark, scratch, name):
    ids = [7, 3, 9, 1, 12, 5, 20, 4, 4, None, 2]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in zip(ids, TEXTS)], "doc_id long, text string, id int, tokens string")
    shards = tokens.write_tokens(docs, f"{scratch}/shards", tokenizer_file(name), end_id=2, shard_tokens=500)
    got = tokens.read_tokens(shards).orderBy("start").collect()
    whole = Tokenizer.from_file(tokenizer_file(name))
    ordered = sorted(zip(ids, TEXTS), key=lambda r: -1 if r[0] is None else r[0])
    assert [r.doc_id for r in got] == [i for i, _ in ordered]
    at = 0
    for r, (_, text) in zip(got, ordered):
        expected = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert r.start == at and np.frombuffer(r.tokens, "<u4").tolist() == expected
        at += len(expected)
    assert tokens.count_token(shards, 2) >= len(ids)
    some = int(np.frombuffer(got[-1].tokens, "<u4")[0])
    places = [(r.doc_id, k) for r in got for k in np.flatnonzero(np.frombuffer(r.tokens, "<u4") == some).tolist()]
    assert sorted(map(tuple, tokens.find_token(shards, some).collect()), key=str) == sorted(places, key=str)


def test_words_are_encoded_as_in_their_text():
    with open(tokenizer_file("byte_bpe_50k.json")) as f:
        encode = tokens.Encoder(f.read(), max_words=50)
    r = random.Random(8)
    parts = [" ", " ", " ", " Ünd", "wörd", "÷", "!?", "\n", "\t", "\xa0", "a", "The", "é", "'s", "'", "12", ".", ",", "<|endoftext|>", "日本", "\x1c", "\u0558"]
    for _ in range(4000):
        text = "".join(r.choices(parts, k=r.randint(0, 12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_no_documents(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    shards = tokens.write_tokens(none, f"{scratch}/none", tokenizer_file("byte_bpe_50k.json"))
    assert tokens.read_tokens(shards).count() == 0 and tokens.count_token(shards, 1) == 0
