"""Text quality by attention over passages (multiple-instance learning).

A document is a bag of passages. Each passage is encoded from the pairs of neighbouring character
classes it holds and from how often its words repeat. Gated attention learns from document labels
alone which passages matter; the weighted mean of the passage encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.text import LOWER, SMALL_BLOCK, row_blocks, text_bytes, words
from podium.llm.training import averaged_round, deal, pack, unpack
from podium.sources.tables import read_table

PASSAGE_WORDS = 64
_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t\v\f", ".", ",", ";:?-'\"()", "!", "|", "*#", "%&$@", "/\\_=+~^", "<>[]{}`"]
_CLASS = np.full(256, 14, np.int64)  # control characters
_CLASS[128:] = 15  # letters outside ASCII
for _k, _chars in enumerate(_GROUPS):
    _CLASS[[ord(c) for c in _chars]] = _k
N_FEATURES = 16 * 16 + 4


def passages(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode every passage of a block of texts.

    Returns the encodings and, for each text, the index of its first passage. A text without
    words is one passage of its own.
    """
    w = words(LOWER[buf], offsets)
    n_rows = len(offsets) - 1
    counts = np.bincount(w.row, minlength=n_rows)
    bags = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(bags)])
    nth = np.arange(len(w.row)) - np.concatenate([[0], np.cumsum(counts)])[w.row]
    of_word = first[w.row] + nth // PASSAGE_WORDS

    # Bytes belong to the passage of the last word begun before them.
    owner = np.zeros(len(buf), np.int64)
    starts = np.concatenate([offsets[:-1], w.start])
    owners = np.concatenate([first[:-1], of_word])
    keep = starts < len(buf)
    np.maximum.at(owner, starts[keep], owners[keep])
    owner = np.maximum.accumulate(owner) if len(buf) else owner
    kind = _CLASS[buf]
    pair = kind[:-1] * 16 + kind[1:]
    inside = owner[:-1] == owner[1:]
    grid = np.bincount(owner[:-1][inside] * 256 + pair[inside], minlength=int(first[-1]) * 256).reshape(-1, 256).astype(np.float32)

    size = np.bincount(of_word, minlength=int(first[-1])).astype(np.float32)
    total = np.maximum(size, 1)
    same = np.zeros(len(w.hash), bool)
    same[1:] = (w.hash[1:] == w.hash[:-1]) & (of_word[1:] == of_word[:-1])
    order = np.lexsort((w.hash, of_word))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (w.hash[order][1:] != w.hash[order][:-1]) | (of_word[order][1:] != of_word[order][:-1])
    extra = np.stack(
        [
            np.bincount(of_word, weights=same, minlength=len(size)) / total,
            np.bincount(of_word[order], weights=fresh, minlength=len(size)) / total,
            np.bincount(of_word, weights=w.end - w.start, minlength=len(size)) / total / 10,
            size / PASSAGE_WORDS,
        ],
        axis=1,
    ).astype(np.float32)
    return np.hstack([np.sqrt(grid / np.maximum(grid.sum(1, keepdims=True), 1)), extra]), first


def _encoded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The passages of a block of texts, encoded a few texts at a time."""
    block = pa.RecordBatch.from_arrays([column], ["text"])
    found = [passages(*text_bytes(part.column("text"))) for part in row_blocks(iter([block]), "text", SMALL_BLOCK)]
    sizes = np.concatenate([np.diff(first) for _, first in found])
    return np.concatenate([x for x, _ in found]), np.concatenate([[0], np.cumsum(sizes)])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and a logistic score, trained with Adam in numpy."""

    def __init__(self, width: int = 24, seed: int = 3):
        r = np.random.default_rng(seed)
        scale = 1 / np.sqrt(N_FEATURES)
        self.p = {
            "W": r.normal(0, 3 * scale, (N_FEATURES, width)),
            "V": r.normal(0, 0.3, (width, width)),
            "U": r.normal(0, 0.3, (width, width)),
            "a": r.normal(0, 0.3, width),
            "c": r.normal(0, 0.3, width),
            "b": np.zeros(1),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _forward(self, x: np.ndarray, first: np.ndarray):
        p = self.p
        at = first[:-1]
        h = np.tanh(x @ p["W"])
        v, u = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        s = (v * u) @ p["a"]
        bag = np.repeat(np.arange(len(at)), np.diff(first))
        e = np.exp(s - np.maximum.reduceat(s, at)[bag])
        w = e / np.add.reduceat(e, at)[bag]
        z = np.add.reduceat(w[:, None] * h, at)
        return h, v, u, w, z, bag, _sigmoid(z @ p["c"] + p["b"])

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(x, first)[-1]

    def fit(self, blocks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], passes: int, batch: int = 64, rate: float = 0.004) -> int:
        """Learn from blocks of (encodings, first passages, labels), each gone through ``passes`` times.

        Returns the number of texts.
        """
        r = np.random.default_rng(11)
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        n = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = texts = 0
        for x, first, y in blocks:
            texts += len(y)
            for _ in range(passes):
                order = r.permutation(len(y))
                for i in range(0, len(y), batch):
                    take = order[i : i + batch]
                    sizes = first[take + 1] - first[take]
                    cut = np.concatenate([[0], np.cumsum(sizes)])
                    rows = np.arange(cut[-1]) + np.repeat(first[take] - cut[:-1], sizes)
                    grads = self._gradients(x[rows], cut, y[take])
                    step += 1
                    for k, g in grads.items():
                        g = g + 1e-4 * self.p[k]
                        m[k] = 0.9 * m[k] + 0.1 * g
                        n[k] = 0.999 * n[k] + 0.001 * g * g
                        self.p[k] = self.p[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(n[k] / (1 - 0.999**step)) + 1e-8)
        return texts

    def _gradients(self, x, first, y):
        p = self.p
        h, v, u, w, z, bag, out = self._forward(x, first)
        d = ((out - y) / len(y)).astype(np.float32)
        dz = d[:, None] * p["c"]
        dw = (dz[bag] * h).sum(1)
        ds = w * (dw - np.add.reduceat(w * dw, first[:-1])[bag])
        dv = ds[:, None] * p["a"] * u * (1 - v * v)
        du = ds[:, None] * p["a"] * v * u * (1 - u)
        dh = w[:, None] * dz[bag] + dv @ p["V"].T + du @ p["U"].T
        return {"W": x.T @ (dh * (1 - h * h)), "V": h.T @ dv, "U": h.T @ du, "a": (ds[:, None] * v * u).sum(0), "c": z.T @ d, "b": d.sum(keepdims=True)}


def train(labelled: DataFrame, label_col: str = "label", id_col: str = "doc_id", text_col: str = "text", part_size: int = 4000, rounds: int = 4, passes: int = 10, labels: DataFrame | None = None) -> AttentionModel:
    """Fit the model on all labelled texts, in parts of about ``part_size`` (see ``podium.llm.training``).

    ``labels`` is the table that holds ``id_col`` and ``label_col``, if the texts' own does not. Rows with a null
    label are left out. Without any labelled row the model scores every text 0.5.
    """
    model = AttentionModel()
    names, like = list(model.p), list(model.p.values())

    def learn(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, int]:
        net = AttentionModel()
        net.p = dict(zip(names, unpack(weights, like)))
        blocks = ((*_encoded(b.column("text")), b.column("label").to_numpy()) for b in row_blocks(batches, "text"))
        n = net.fit(blocks, passes)
        return pack([net.p[k] for k in names]), n

    rows, n, _ = deal(labelled, label_col, id_col, text_col, part_size, labels)
    try:
        if not n:
            model.p["c"][:] = 0
            return model
        weights = pack(like)
        for _ in range(rounds):
            weights = averaged_round(rows, weights, learn)
        model.p = dict(zip(names, unpack(weights, like)))
        return model
    finally:
        rows.unpersist()


def score(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1; higher means better quality.

    Returns (``id_col``, ``score``). Null and empty texts get the score of an empty passage;
    repeated rows get equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.p)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = AttentionModel()
        net.p = shared.value
        for block in row_blocks(batches, "text"):
            out = net.score(*_encoded(block.column("text")))
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(out.astype(np.float64))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def keep(docs: DataFrame, model: AttentionModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows whose text scores ``least`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model.p)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = AttentionModel()
        net.p = shared.value
        for block in row_blocks(batches, text_col):
            yield block.filter(pa.array(net.score(*_encoded(block.column(at))) >= least))

    return docs.mapInArrow(run, docs.schema)


def fold(id_col: str, folds: int) -> Column:
    """Fold of an id: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from four of five labelled ones; the fifth is held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.filter(fold("doc_id", 5) != 0), "quality", labels=read_table(spark, tables_dir, "labels"))
    return score(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
