"""Benchmark passages in documents, found by edit distance.

Texts are sequences of words. A random walk over a sequence (the CGK embedding) repeats or skips
words so that sequences a few edits apart read the same at most steps; edit distance becomes a
count of differing steps. Buckets keyed by a few sampled steps, over several walks, then bring
benchmark items together with windows of their own length, and the edit distance of each such pair
is computed in full.

Windows are taken where a document shares three consecutive words with an item: within the allowed
number of edits at least one such run must survive, so this passes over no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.text import LOWER, SMALL_BLOCK, mix, row_blocks, text_bytes, words
from podium.sources.tables import read_table

RUN = 3
WALKS = 8
BANDS = 12
SAMPLES = 2
_draw = np.random.default_rng(41)
_PLACES = _draw.random((BANDS, SAMPLES))
_WALK_SEEDS = _draw.integers(1, 1 << 63, (WALKS, 1), dtype=np.uint64)


def allowed_edits(n: np.ndarray, share: float) -> np.ndarray:
    """Edits allowed for items of ``n`` words: a share of them, and few enough that a run survives."""
    return np.maximum(np.minimum((n * share).astype(np.int64), (n - RUN) // (RUN + 1)), 0)


def bucket_keys(symbols: np.ndarray, start: np.ndarray, limit: np.ndarray, n: int) -> np.ndarray:
    """Bucket keys (window x key) of the windows of ``n`` symbols at ``start``.

    A window that reaches ``limit``, the end of its text, goes on with padding.
    """
    end = np.minimum(start + n, limit)
    at = np.repeat(start[None, :], WALKS, 0)
    steps = np.unique((_PLACES * 2 * n).astype(np.int64))
    held = {}
    for t in range(int(steps[-1]) + 1):
        now = np.where(at < end, symbols[np.minimum(at, len(symbols) - 1)], np.uint64(0))
        if t in steps:
            held[t] = now
        at += (mix(now ^ (_WALK_SEEDS + np.uint64(t))) & np.uint64(1)).astype(np.int64)
    keys = []
    for band, places in enumerate((_PLACES * 2 * n).astype(np.int64)):
        key = _WALK_SEEDS + np.uint64(band * 1000 + n)
        for t in places:
            key = mix(key ^ held[int(t)])
        keys.append(key)
    return np.concatenate(keys).T


def least_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between an item and any stretch of a text, and where that stretch ends."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, w in enumerate(item):
        new = np.concatenate([[i + 1], np.minimum(row[:-1] + (text != w), row[1:] + 1)])
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min()), int(row.argmin())


class Items(NamedTuple):
    """Benchmark items as word hashes, their three-word runs and their buckets, all sorted by hash."""

    ids: list
    symbols: list[np.ndarray]
    edits: np.ndarray
    run: np.ndarray
    run_offset: np.ndarray
    run_length: np.ndarray
    filter: np.ndarray
    key: np.ndarray
    key_item: np.ndarray


def _runs(symbols: np.ndarray) -> np.ndarray:
    out = symbols
    for _ in range(RUN - 1):
        out = mix(out[:-1]) + symbols[len(symbols) - len(out) + 1 :]
    return mix(out)


def prepare_items(ids: list, texts: list[str], share: float) -> Items:
    buf, offsets = text_bytes(pa.array(texts, pa.string()))
    w = words(LOWER[buf], offsets)
    at = np.searchsorted(w.row, np.arange(len(offsets)))
    pairs = [(i, w.hash[a:b]) for i, a, b in zip(ids, at, at[1:]) if b - a >= RUN]
    ids, symbols = [i for i, _ in pairs], [s for _, s in pairs]
    n = np.array([len(s) for s in symbols], np.int64)
    run = np.concatenate([_runs(s) for s in symbols]) if pairs else np.zeros(0, np.uint64)
    offset = np.concatenate([np.arange(k - RUN + 1) for k in n]) if pairs else np.zeros(0, np.int64)
    length = np.repeat(n, n - RUN + 1)
    seeds = np.unique(np.stack([run, offset.astype(np.uint64), length.astype(np.uint64)]), axis=1)
    present = np.zeros(1 << 20, bool)
    present[(seeds[0] >> np.uint64(44)).astype(np.int64)] = True
    keys = [bucket_keys(s, np.zeros(1, np.int64), np.array([len(s)]), len(s))[0] for s in symbols]
    key = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
    order = np.argsort(key, kind="stable")
    owner = np.repeat(np.arange(len(symbols)), [len(k) for k in keys])
    return Items(ids, symbols, allowed_edits(n, share), seeds[0], seeds[1].astype(np.int64), seeds[2].astype(np.int64), present, key[order], owner[order])


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand index ranges: for each element, the number of its range and the index itself."""
    n = high - low
    of = np.repeat(np.arange(len(n)), n)
    return of, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[of]


def find_items(column: pa.Array, items: Items) -> list[tuple[int, int, int, int]]:
    """(row, item, edits, word position) of every benchmark item found in a block of texts."""
    buf, offsets = text_bytes(column)
    w = words(LOWER[buf], offsets)
    if len(w.hash) < RUN or not len(items.run):
        return []
    row_end = np.searchsorted(w.row, np.arange(len(offsets) - 1), "right")
    row_start = np.searchsorted(w.row, np.arange(len(offsets) - 1), "left")
    run = _runs(w.hash)
    at = np.flatnonzero(items.filter[(run >> np.uint64(44)).astype(np.int64)] & (w.row[: len(run)] == w.row[RUN - 1 :]))
    of, seed = _spread(np.searchsorted(items.run, run[at], "left"), np.searchsorted(items.run, run[at], "right"))
    if not len(of):
        return []
    start = np.maximum(at[of] - items.run_offset[seed], row_start[w.row[at[of]]])
    windows = np.unique(np.stack([items.run_length[seed], start]), axis=1)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for n in np.unique(windows[0]):
        begin = windows[1][windows[0] == n]
        for part in np.array_split(begin, -(-len(begin) // 20_000)):
            keys = bucket_keys(w.hash, part, row_end[w.row[part]], int(n))
            flat = keys.ravel()
            which, hit = _spread(np.searchsorted(items.key, flat, "left"), np.searchsorted(items.key, flat, "right"))
            found = np.unique(np.stack([which // keys.shape[1], items.key_item[hit]]), axis=1)
            for k, item in found.T.tolist():
                row, most = int(w.row[part[k]]), int(items.edits[item])
                if best.get((row, item), (most + 1, 0))[0] == 0:
                    continue
                low, high = max(part[k] - most, row_start[row]), min(part[k] + n + most, row_end[row])
                edits, _ = least_edits(items.symbols[item], w.hash[low:high])
                if edits <= most and edits < best.get((row, item), (most + 1, 0))[0]:
                    best[row, item] = (edits, int(part[k] - row_start[row]))
    return [(row, item, e, p) for (row, item), (e, p) in sorted(best.items())]


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    items_per_pass: int = 20_000,
) -> DataFrame:
    """Find every benchmark item that a document holds with at most ``edit_share`` of its words edited.

    Returns (``id_col``, ``item_col``, ``edits``, ``word``): the fewest edits (words put in, taken
    out or replaced) and about where the passage begins. Items of fewer than three words, null and
    empty texts match nothing; repeated rows repeat their matches; other columns are ignored.

    Items are sent to the executors ``items_per_pass`` at a time; a larger benchmark takes several
    passes over the documents.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.filter(F.col("text").isNotNull()).select(F.col(item_col).alias("item"), "text").distinct()
    item_type, id_type = items.schema["item"].dataType.simpleString(), rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, item {item_type}, edits int, word int"
    passes = max(1, -(-items.count() // items_per_pass))

    def searched(part: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(prepare_items([r.item for r in own], [r.text for r in own], edit_share))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in row_blocks(batches, "text", 2 * SMALL_BLOCK):
                found = find_items(block.column("text"), shared.value)
                ids = block.column("id").take(pa.array([f[0] for f in found], pa.int64()))
                names = pa.array([shared.value.ids[f[1]] for f in found], block_type)
                yield pa.RecordBatch.from_arrays(
                    [ids, names, pa.array([f[2] for f in found], pa.int32()), pa.array([f[3] for f in found], pa.int32())], ["id", "item", "edits", "word"]
                )

        return rows.mapInArrow(run, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    block_type = to_arrow_type(items.schema["item"].dataType)
    out = searched(0)
    for part in range(1, passes):
        out = out.union(searched(part))
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the corpus, a row for each document and item."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
