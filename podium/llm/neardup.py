"""Near-duplicate documents by MinHash banding with exact confirmation.

A document is the set of its word shingles. Documents with equal sets form a class and only one of
them takes part. Many universal hash minima are cut into bands; documents that agree on a band
share a bucket. A bucket does not pair all its members: each is compared with the bucket's two pivots,
which are the same documents in most bands, so a large group of near copies costs a few pairs per
member. Pairs are checked on their signatures and then on the full sets, and linked documents are
gathered into components. Buckets that still hold several components are searched again for pairs
between these, by the rarest shingles that two documents share, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.components import star_components
from podium.llm.text import LOWER, SMALL_BLOCK, mix, row_blocks, text_bytes, words
from podium.sources.tables import read_table
from podium.workspace import cut_lineage

#: Bands and minima per band: a pair of similarity 0.8 shares no band once in 150,000 times.
BANDS, ROWS = 30, 5
_draw = np.random.default_rng(29)
_FACTORS = _draw.integers(1, 1 << 31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32)
_ROW_FACTORS = _draw.integers(1, 1 << 63, (1, ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``size`` words.

    Letters A-Z are lower-cased and words end at ASCII white space. A text of fewer words is one
    shingle of all of them; a text without words has none.
    """
    buf, offsets = text_bytes(column)
    w = words(LOWER[buf], offsets)
    at = np.searchsorted(w.row, np.arange(len(offsets)))
    joined = w.hash
    for k in range(1, size):
        joined = mix(joined[:-1] + np.uint64(k)) + w.hash[k:]
    out = []
    for a, b in zip(at.tolist(), at[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(joined[a : b - size + 1]))
        else:
            x = w.hash[a : min(a + 1, b)]
            for k in range(1, b - a):
                x = mix(x + np.uint64(k)) + w.hash[a + k : a + k + 1]
            out.append(mix(x))
    return out


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 1024):
        low = np.minimum(low, (_FACTORS * x[i : i + 1024] + _SHIFTS).min(1))
    return low


def _signatures(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, "text", SMALL_BLOCK):
            sets = shingle_sets(block.column("text"), size)
            low = np.array([minima(s) for s in sets])
            bands = mix((low.reshape(-1, BANDS, ROWS).astype(np.uint64) * _ROW_FACTORS).sum(2) + np.arange(BANDS, dtype=np.uint64))
            keys = [int(s.sum() & np.uint64(2**63 - 1)) for s in sets]
            more = [int(np.bitwise_xor.reduce(mix(s)) >> np.uint64(1)) if len(s) else 0 for s in sets]
            flat = pa.array(bands.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array(more, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), flat),
                    pa.array([v.tobytes() for v in low.astype(np.uint8)], pa.binary()),
                ],
                ["id", "n", "key", "more", "bands", "signature"],
            )

    return run


def _similar_signatures(least: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x, y = (np.frombuffer(b"".join(b.column(c).to_pylist()), np.uint8).reshape(b.num_rows, -1) for c in ("sa", "sb"))
                yield b.select(["a", "b"]).filter(pa.array((x == y).sum(1) >= least))

    return run


def _shingle_lists(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in row_blocks(batches, "text", SMALL_BLOCK):
            sets = [pa.array(s.view(np.int64)) for s in shingle_sets(b.column("text"), size)]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays(sets))], ["id", "shingles"])

    return run


def _confirm(pairs: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures and then whose full shingle sets are similar enough."""
    mean = BANDS * ROWS * percent / 100
    least = int(mean - 6 * (mean * (1 - percent / 100)) ** 0.5)  # six standard deviations below
    sa, sb = (signed.select(F.col("id").alias(c), F.col("signature").alias(f"s{c}")) for c in "ab")
    likely = cut_lineage(pairs.join(sa, "a").join(sb, "b").select("a", "b", "sa", "sb").mapInArrow(_similar_signatures(least), pairs.select("a", "b").schema))
    # Compared row by row: a long pivot stands in many pairs, and a batch of these would not fit in memory.
    xa, xb = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"x{c}")) for c in "ab")
    met = likely.join(xa, "a").join(xb, "b").select("a", "b", (F.size("xa") + F.size("xb")).alias("total"), F.size(F.array_intersect("xa", "xb")).alias("both"))
    return cut_lineage(met.filter((F.col("both") > 0) & (100 * F.col("both") >= percent * (F.col("total") - F.col("both")))).select("a", "b"))


def _mixed(rows: DataFrame, *keys: str) -> DataFrame:
    """Keys whose rows lie in more than one component, with their number of rows and their least size."""
    found = rows.groupBy(*keys).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("rows"), F.min("n").alias("least_n"))
    return found.filter("low <> high").drop("low", "high")


def _untried_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different components, beside the same pivot, that may still be similar enough.

    Only shingles that also stand in another component can be shared with it. Each document's are put in
    order, rarest first. The first one that two documents share bounds their overlap: by what
    either has from there on. So a pair is only tried on a shingle after which both have enough left, which
    keeps common passages from pairing all the documents that hold them.
    """
    spread = sets.select("id", F.explode("shingles").alias("shingle")).join(members.select("id", "n", "pivot", "component").distinct(), "id")
    key = ["pivot", "shingle"]
    shared = spread.join(_mixed(spread, *key).select(*key, "rows"), key)
    onward = F.row_number().over(Window.partitionBy("pivot", "id").orderBy(F.desc("rows"), "shingle"))
    rare = cut_lineage(shared.withColumn("left", onward).filter(F.col("left") * 100 >= F.col("n") * percent).drop("rows"))

    def enough(left: Column, sizes: Column) -> Column:
        return (100 + percent) * left >= percent * sizes

    hopeful = cut_lineage(rare.join(_mixed(rare, *key).select(*key, "least_n"), key).filter(enough(F.col("left"), F.col("n") + F.col("least_n"))).drop("least_n"))
    side = cut_lineage(hopeful.join(_mixed(hopeful, *key).select(*key), key))
    x, y = (side.select(*key, *[F.col(c).alias(c + k) for c in ("id", "component", "n", "left")]) for k in "xy")
    apart = (F.col("idx") < F.col("idy")) & (F.col("componentx") != F.col("componenty"))
    pairs = x.join(y, key).filter(apart & enough(F.least("leftx", "lefty"), F.col("nx") + F.col("ny")))
    return pairs.select(F.col("idx").alias("a"), F.col("idy").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns (``id_col``, ``n_shingles``, ``component_id``, ``kept``): the size of the set, the
    least id reachable over links, and whether that is the document's own. Texts without words, and
    null ids, are linked with nothing and kept. Rows that repeat an id share its component; other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(texts.mapInArrow(_signatures(shingle_words), "id long, n long, key long, more long, bands array<long>, signature binary"))
    some = signed.filter("n > 0 and id is not null")
    classes = some.groupBy("n", "key", "more").agg(F.min("id").alias("rep"))
    least = cut_lineage(some.join(classes, (some.id == classes.rep) & (some.key == classes.key) & (some.more == classes.more), "left_semi").dropDuplicates(["id", "key"]))

    # Buckets of two and more have two pivots. One is the member that meets most others over all bands, which
    # is the document that the copies of a group stay closest to. The other is the smallest, closest to
    # documents that have little but a common passage.
    bucketed = least.select("id", "n", F.explode("bands").alias("band"))
    crowded = bucketed.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    met = cut_lineage(bucketed.join(crowded, "band"))
    rank = met.groupBy("id").agg(F.struct(F.sum("members"), F.xxhash64("id")).alias("rank"))
    pivots = met.join(rank, "id").groupBy("band").agg(F.max_by("id", "rank").alias("pivot"), F.min_by("id", F.struct("n", "rank")).alias("smallest"))
    buckets = cut_lineage(met.select("band", "id", "n").join(pivots, "band"))
    pairs = buckets.select("id", F.explode(F.array("pivot", "smallest")).alias("to")).filter("id <> to")
    pairs = cut_lineage(pairs.select(F.least("id", "to").alias("a"), F.greatest("id", "to").alias("b")).distinct())
    named = cut_lineage(buckets.select("id").distinct())  # of known size, so that few ids need no shuffle of the texts
    sets = cut_lineage(texts.join(named, "id", "left_semi").mapInArrow(_shingle_lists(shingle_words), "id long, shingles array<long>"))
    links = _confirm(pairs, least, sets, percent)
    components = cut_lineage(star_components(links))

    # Buckets that hold several components: their pairs between components are still to be tried.
    label = components.select(F.col("node").alias("id"), "component")
    labelled = cut_lineage(buckets.join(label, "id", "left").select("band", "pivot", "id", "n", F.coalesce("component", "id").alias("component")))
    rest = _untried_pairs(labelled.join(_mixed(labelled, "band").select("band"), "band"), sets, percent)
    found = _confirm(cut_lineage(rest.join(pairs, ["a", "b"], "left_anti")), least, sets, percent)
    if not found.isEmpty():
        components = cut_lineage(star_components(links.union(found)))

    named = classes.join(components.withColumnRenamed("node", "rep"), "rep", "left").select("n", "key", "more", F.coalesce("component", "rep").alias("component"))
    return signed.join(named, ["n", "key", "more"], "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the one with the least id.

    Rows without an id or without words are all kept. Rows that share an id but hold different texts are
    different documents.
    """
    keyed = docs.withColumn("__key", F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col, text_col)))
    groups = near_duplicates(keyed, id_col="__key", text_col=text_col).filter(F.col("__key").isNotNull() & (F.col("n_shingles") > 0))
    ids = keyed.select(F.col("__key").alias("key"), F.col(id_col).alias("id")).distinct()
    members = cut_lineage(groups.groupBy(F.col("__key").alias("key")).agg(F.min("component_id").alias("component"), F.count(F.lit(1)).alias("rows")).join(ids, "key"))
    first = members.groupBy("component").agg(F.min(F.struct("id", "key"))["key"].alias("key"))
    dropped = members.join(first, "key", "left_anti").select("key")
    again = cut_lineage(members.filter("rows > 1").join(first, "key", "left_semi").select("key"))
    once = keyed.join(dropped.union(again), keyed["__key"] == F.col("key"), "left_anti")
    if not again.isEmpty():
        once = once.union(keyed.join(again, keyed["__key"] == F.col("key"), "left_semi").dropDuplicates(["__key"]))
    return once.drop("__key")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document under a similarity of 0.8 over two-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
