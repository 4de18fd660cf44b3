"""Toxicity of texts by a convolutional network over hashed word embeddings.

A word is embedded as the sum of hashed vectors for itself and for its first letters, so unseen
endings of a known word stay near it. Filters over one, two and three neighbouring words are
max-pooled over the whole text and scored. A threshold is calibrated for each language, which is
told from the text's own function words; scores are shifted so that the threshold reads 0.7
everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.quality import fold
from podium.llm.text import LOWER, mix, prefix_hashes, range_hash, row_blocks, text_bytes, word_edges
from podium.llm.training import averaged_round, deal, pack, sum_of_parts, unpack
from podium.sources.tables import read_table

THRESHOLD = 0.7
BUCKETS = 1 << 18
DIMS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PREFIXES = (4, 6)

#: Frequent short words that tell a text's language.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was with as on be by this are from at or an",
    "de": "der die und das den von zu mit sich des auf ist im dem nicht ein eine als auch es",
    "fr": "le la les et des est une du que dans qui pour pas sur au plus par ce il ne",
    "es": "el los las que y del una por con para se lo como su al o pero sus le ha",
}
_LETTERS = LOWER.copy()
_LETTERS[:128][~np.array([chr(i).isalnum() for i in range(128)])] = 0x20


def _function_word_table() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words that belong to one language only, sorted, with the language's number."""
    every = [w for text in FUNCTION_WORDS.values() for w in text.split()]
    pairs = [(w, k) for k, text in enumerate(FUNCTION_WORDS.values()) for w in text.split() if every.count(w) == 1]
    buf, offsets = text_bytes(pa.array([w for w, _ in pairs]))
    h = mix(range_hash(prefix_hashes(buf), offsets[:-1], offsets[1:]))
    order = np.argsort(h)
    return h[order], np.array([k for _, k in pairs])[order]


_FUNCTION_HASHES, _FUNCTION_LANGS = _function_word_table()


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of every word of a block of texts, the first position of each text, its language.

    Bucket 0 stands for padding; every text ends with enough of it that no filter reaches into the
    next text. The language is -1 where no function word is known.
    """
    buf, offsets = text_bytes(column)
    buf = _LETTERS[buf]
    start, end = word_edges(buf, offsets)
    row = np.searchsorted(offsets, start, "right") - 1
    prefix = prefix_hashes(buf)
    whole = mix(range_hash(prefix, start, end))
    hashes = [whole] + [mix(range_hash(prefix, start, np.minimum(start + n, end)) + np.uint64(n)) for n in PREFIXES]
    n_rows, pad = len(offsets) - 1, max(WIDTHS)
    first = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n_rows) + pad)])
    ids = np.zeros((int(first[-1]), len(hashes)), np.int32)
    ids[np.arange(len(row)) + row * pad] = np.stack([(h % np.uint64(BUCKETS - 1)).astype(np.int32) + 1 for h in hashes], axis=1)
    at = np.minimum(np.searchsorted(_FUNCTION_HASHES, whole), len(_FUNCTION_HASHES) - 1)
    known = _FUNCTION_HASHES[at] == whole
    votes = np.bincount(row[known] * len(FUNCTION_WORDS) + _FUNCTION_LANGS[at[known]], minlength=n_rows * len(FUNCTION_WORDS)).reshape(n_rows, -1)
    return ids, first, np.where(votes.max(1, initial=0) > 0, votes.argmax(1), -1)


class ConvolutionModel:
    """Embeddings, filters and output weights, trained with stochastic gradients in numpy."""

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        self.embedding = r.normal(0, 0.02, (BUCKETS, DIMS)).astype(np.float32)
        self.embedding[0] = 0
        self.filters = [r.normal(0, 0.3, (w, DIMS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.out = r.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
        self.base = np.float32(0)
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1, np.float32)  # the last: unknown language

    def _vectors(self, ids: np.ndarray) -> np.ndarray:
        x = self.embedding[ids[:, 0]]
        for k in range(1, ids.shape[1]):
            x += self.embedding[ids[:, k]]
        return x

    def _maps(self, x: np.ndarray) -> np.ndarray:
        maps = np.zeros((len(x), len(self.bias)), np.float32)
        for j, f in enumerate(self.filters):
            part = maps[:, j * FILTERS : (j + 1) * FILTERS]
            for k in range(len(f)):
                part[: len(x) - k] += x[k:] @ f[k]
        return maps

    def logits(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        pooled = np.maximum.reduceat(self._maps(self._vectors(ids)), first[:-1])
        return np.maximum(pooled + self.bias, 0) @ self.out + self.base

    def score(self, ids: np.ndarray, first: np.ndarray, lang: np.ndarray) -> np.ndarray:
        """Probability after the shift that puts the language's threshold at THRESHOLD."""
        x = self.logits(ids, first).astype(np.float64) - self.thresholds[lang] + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.out, self.base]

    def set_weights(self, arrays: list[np.ndarray]) -> None:
        self.embedding, *self.filters, self.bias, self.out, self.base = arrays

    def fit(self, blocks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], positive: float, passes: int, rate: float, batch: int = 24) -> int:
        """Learn from blocks of (buckets, first positions, labels), each gone through ``passes`` times.

        ``positive`` is the share of positive texts; both labels get equal weight. Returns the number of texts.
        """
        r = np.random.default_rng(13)
        texts = 0
        for ids, first, y in blocks:
            texts += len(y)
            bags = [ids[a:b] for a, b in zip(first, first[1:])]
            weight = np.where(y > 0, 0.5 / max(positive, 1e-3), 0.5 / max(1 - positive, 1e-3)).astype(np.float32)
            for _ in range(passes):
                order = r.permutation(len(y))
                for i in range(0, len(y), batch):
                    take = order[i : i + batch]
                    self._step([bags[j] for j in take], y[take], weight[take], rate)
        return texts

    def start_from_odds(self, neg: np.ndarray, pos: np.ndarray, n_neg: float, n_pos: float) -> None:
        """Begin with each bucket's log-odds of standing in a positive text as its first dimension.

        ``neg`` and ``pos`` count the texts of either label that hold a bucket.
        """
        odds = np.log((pos + 0.5) / (n_pos + 1)) - np.log((neg + 0.5) / (n_neg + 1))
        self.embedding[:, 0] = np.clip(odds, -2, 6) * (pos + neg) / (pos + neg + 3 + n_pos / 50) / 4
        self.embedding[0] = 0

    def _step(self, bags: list[np.ndarray], y: np.ndarray, weight: np.ndarray, rate: float) -> None:
        ids = np.concatenate(bags)
        first = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
        x = self._vectors(ids)
        maps = self._maps(x)
        best = np.stack([a + maps[a:b].argmax(0) for a, b in zip(first, first[1:])])  # text x filter
        act = np.maximum(np.take_along_axis(maps, best, 0) + self.bias, 0)
        p = 1 / (1 + np.exp(-np.clip(act @ self.out + self.base, -30, 30)))
        d = ((p - y) * weight / len(y)).astype(np.float32)
        dact = d[:, None] * self.out * (act > 0)
        self.out -= rate * (act.T @ d + 1e-4 * self.out)
        self.base -= rate * d.sum()
        self.bias -= rate * dact.sum(0)
        for j, f in enumerate(self.filters):
            at, g = best[:, j * FILTERS : (j + 1) * FILTERS], dact[:, j * FILTERS : (j + 1) * FILTERS]
            for k in range(len(f)):
                pos = np.minimum(at + k, len(x) - 1)
                back = np.einsum("tf,df->tfd", g, f[k])
                f[k] -= rate * np.einsum("tf,tfd->df", g, x[pos])
                for c in range(ids.shape[1]):
                    np.add.at(self.embedding, ids[pos, c], -rate * back)
        self.embedding[0] = 0

    def calibrate(self, lang: np.ndarray, score: np.ndarray, pos: np.ndarray, n: np.ndarray, least: int = 5) -> None:
        """Per language, the middle of the widest gap in scores that gives the best F1.

        Takes the numbers of positive and of all texts for each language and score. Languages with fewer
        than ``least`` texts of either label take the threshold of all texts.
        """

        def best(chosen: np.ndarray) -> float:
            s, at = np.unique(-score[chosen], return_inverse=True)
            s, t, every = -s, np.bincount(at, pos[chosen]), np.bincount(at, n[chosen])
            f1 = 2 * np.cumsum(t) / (np.cumsum(every) + t.sum())
            gap = s - np.append(s[1:], s[-1] - 1)
            i = max(np.flatnonzero(f1 >= f1.max() - 1e-9), key=lambda k: gap[k])
            return float(s[i] - gap[i] / 2)

        self.thresholds[:] = best(n > 0) if pos.any() else score.max() + 3
        for k in range(len(FUNCTION_WORDS)):
            own = lang == k
            if min(pos[own].sum(), (n - pos)[own].sum()) >= least:
                self.thresholds[k] = best(own)


def train(labelled: DataFrame, label_col: str = "label", id_col: str = "doc_id", text_col: str = "text", part_size: int = 20000, rounds: int = 4, steps: int = 1600, labels: DataFrame | None = None) -> ConvolutionModel:
    """Fit the network on all labelled texts, in parts of about ``part_size`` (see ``podium.llm.training``).

    Each part takes about ``steps`` steps in all. The thresholds come from the scores of all labelled texts,
    counted in steps of 1/256. ``labels`` is the table that holds ``id_col`` and ``label_col``, if the texts' own
    does not. Rows with a null label are left out. Without labelled rows, or without a
    positive one, every text scores below the threshold.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        for block in row_blocks(batches, "text"):
            yield *word_buckets(block.column("text")), block.column("label").to_numpy()

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen, texts = np.zeros((2, BUCKETS)), np.zeros(2)
        for ids, first, _, y in blocks(batches):
            for a, b, label in zip(first, first[1:], y > 0):
                seen[int(label), np.unique(ids[a:b])] += 1
                texts[int(label)] += 1
        return np.concatenate([seen.ravel(), texts])

    model = ConvolutionModel()
    rows, n, parts = deal(labelled, label_col, id_col, text_col, part_size, labels)
    try:
        if not n:
            model.thresholds[:] = 30
            return model
        seen = sum_of_parts(rows, count)
        positive = seen[-1] / n
        model.start_from_odds(seen[:BUCKETS], seen[BUCKETS : 2 * BUCKETS], *seen[-2:])
        passes = -(-steps * 24 * parts // (rounds * n))
        weights = pack(model.weights())
        for k in range(rounds):

            def learn(start: np.ndarray, batches: Iterator[pa.RecordBatch], rate: float = 0.1 * (1 - k / rounds)) -> tuple[np.ndarray, int]:
                net = ConvolutionModel()
                net.set_weights(unpack(start, net.weights()))
                texts = net.fit(((ids, first, y) for ids, first, _, y in blocks(batches)), positive, passes, rate)
                return pack(net.weights()), texts

            weights = averaged_round(rows, weights, learn)
        model.set_weights(unpack(weights, model.weights()))
        shared = rows.sparkSession.sparkContext.broadcast(model)

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, first, lang, y in blocks(batches):
                near = np.round(np.clip(shared.value.logits(ids, first), -1000, 1000) * 256).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(near), pa.array(y > 0)], ["lang", "near", "positive"])

        counts = rows.mapInArrow(scores, "lang int, near int, positive boolean").groupBy("lang", "near")
        found = counts.agg(F.count_if("positive").alias("pos"), F.count(F.lit(1)).alias("n")).toPandas()
        model.calibrate(found.lang.to_numpy(), found.near.to_numpy() / 256, found.pos.to_numpy(), found.n.to_numpy())
        return model
    finally:
        rows.unpersist()


def score(docs: DataFrame, model: ConvolutionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1; 0.7 and more means toxic.

    Returns (``id_col``, ``score``). Null and empty texts get the score of a text without words;
    repeated rows get equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, "text"):
            out = shared.value.score(*word_buckets(block.column("text")))
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(out)], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two of three labelled ones; the third is held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.filter(fold("doc_id", 3) != 1), "toxic", labels=read_table(spark, tables_dir, "labels"))
    return score(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
