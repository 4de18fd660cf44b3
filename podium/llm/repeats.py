"""Remove passages that already stand earlier in the corpus, byte for byte.

Suffix arrays find repeated strings wherever they begin, but only within one array. To bring equal
strings together, every window of ``length`` bytes is assigned an anchor: the stretch inside it with
the least hash. Equal windows have equal anchors, so all windows of an anchor, a short segment of
text, are sent to the same place. Anchors that stand once are dropped there, and segments that are
wholly equal are settled at once, within a block of texts before anything is sent. The rest, segments with a common anchor and different
surroundings, are joined into texts of bounded size; a suffix array of each and the prefixes that
neighbours share tell which windows stand earlier.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.suffixes import common_prefixes, suffix_array
from podium.llm.text import mix, prefix_hashes, range_hash, row_blocks, text_bytes
from podium.sources.tables import read_table
from podium.workspace import cut_lineage

ANCHOR = 40
#: A segment: its anchor's hash, its own hash, its document, its first window and how many it has.
SEGMENT = "anchor long, hash long, id long, key long, at long, n int, settled boolean"


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` hashes, the position of the least one (ties: the first)."""
    best, reach = np.arange(len(hashes)), 1
    while reach < width:
        step = min(reach, width - reach)
        a, b = best[:-step], best[step:]
        best = np.where(hashes[b] < hashes[a], b, a)
        reach += step
    return best


def later_copies(anchor: np.ndarray, own: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which segments stand after an equal one of the same block; places: id, key and position."""
    order = np.lexsort((*places[::-1], own, anchor))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (anchor[order][1:] != anchor[order][:-1]) | (own[order][1:] != own[order][:-1])
    first = order[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    later = np.empty(len(order), bool)
    later[order] = (places[:, order] != places[:, first]).any(0)
    return later


def _segments(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, "text"):
            buf, offsets = text_bytes(block.column("text"))
            if len(buf) < length:
                continue
            prefix = prefix_hashes(buf)
            stretch = np.arange(len(buf) - ANCHOR + 1)
            hashes = mix(range_hash(prefix, stretch, stretch + ANCHOR))
            anchor = anchors(hashes, length - ANCHOR + 1)
            row = np.repeat(np.arange(block.num_rows), np.diff(offsets))[: len(anchor)]
            inside = np.arange(len(anchor)) + length <= offsets[row + 1]
            fresh = inside.copy()
            fresh[1:] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            start = np.flatnonzero(fresh)
            n = np.diff(np.append(np.cumsum(inside)[start] - 1, inside.sum()))
            own = mix(range_hash(prefix, start, start + n + length - 1) + (anchor[start] - start).astype(np.uint64))
            of, own_anchor, at = pa.array(row[start]), hashes[anchor[start]], start - offsets[row[start]]
            ids, keys = block.column("id").take(of), block.column("key").take(of)
            settled = later_copies(own_anchor, own, np.stack([ids.to_numpy(), keys.to_numpy(), at]))
            # Settled copies need no company: a hash of their place spreads them over all tasks.
            apart = mix(keys.to_numpy().view(np.uint64) + mix(at.astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.where(settled, apart, own_anchor).view(np.int64)),
                    pa.array(own.view(np.int64)),
                    ids,
                    keys,
                    pa.array(at),
                    pa.array(n.astype(np.int32)),
                    pa.array(settled),
                ],
                ["anchor", "hash", "id", "key", "at", "n", "settled"],
            )

    return run


def _cut_segments(length: int) -> Callable:
    """Bytes of the wanted segments of each text; those of crowded anchors as hashes of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, "text"):
            out: list[tuple] = []
            for text, id_, key, wanted in zip(block.column("text").cast(pa.binary()).to_pylist(), block.column("id").to_pylist(), block.column("key").to_pylist(), block.column("wanted").to_pylist()):
                crowded = [w for w in wanted if w["crowded"]]
                if crowded:
                    prefix = prefix_hashes(np.frombuffer(text, np.uint8))
                    at = np.concatenate([np.arange(w["at"], w["at"] + w["n"]) for w in crowded])
                    out += [(h, id_, key, a, 1, None) for a, h in zip(at.tolist(), mix(range_hash(prefix, at, at + length)).view(np.int64).tolist())]
                out += [(w["anchor"], id_, key, w["at"], w["n"], text[w["at"] : w["at"] + w["n"] + length - 1]) for w in wanted if not w["crowded"]]
            columns = list(zip(*out)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "id", "key", "at", "n", "segment"])

    return run


def repeated_windows(segments: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of the segments whose windows also stand in an earlier segment of the table."""
    segments = segments.sort_by([("id", "ascending"), ("key", "ascending"), ("at", "ascending")]).combine_chunks()
    places = np.stack([segments[c].to_numpy() for c in ("id", "key", "at")])
    segments = segments.filter(pa.array(np.append(True, (places[:, 1:] != places[:, :-1]).any(0)))).combine_chunks()  # repeated rows
    text, offsets = text_bytes(segments["segment"].chunk(0))
    n = segments["n"].to_numpy().astype(np.int64)
    of = np.repeat(np.arange(len(n)), np.diff(offsets))
    is_window = np.arange(len(text)) - offsets[of] < n[of]
    order = suffix_array(text, length)
    order = order[is_window[order]]
    shared = np.zeros(len(text), np.int64)
    shared[np.flatnonzero(is_window)] = common_prefixes(text, order, length)
    begins = np.flatnonzero(shared[order] < length)
    # Segments stand in reading order, and so do their windows: the least position is the earliest.
    first = np.repeat(np.minimum.reduceat(order, begins), np.diff(np.append(begins, len(order))))
    at = np.sort(order[order > first])
    # Neighbouring windows of a segment form one span.
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (of[at][1:] != of[at][:-1])
    a = at[new]
    b = at[np.append(new[1:], True)] if len(at) else at
    rows, shift = of[a], segments["at"].to_numpy()[of[a]] - offsets[of[a]]
    return pa.RecordBatch.from_arrays(
        [segments["id"].chunk(0).take(pa.array(rows)), segments["key"].chunk(0).take(pa.array(rows)), pa.array(a + shift), pa.array(b + shift + length)],
        ["id", "key", "start", "end"],
    )


def _search(length: int, max_bytes: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("segment").nbytes
            if size >= max_bytes:
                rows = pa.Table.from_batches(held).combine_chunks()
                cut = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"][-1].as_py()))
                if cut:  # the last anchor may go on in the next batch
                    yield repeated_windows(rows.slice(0, cut), length)
                    held = rows.slice(cut).to_batches()
                    size = rows.slice(cut)["segment"].nbytes
        if sum(b.num_rows for b in held):
            yield repeated_windows(pa.Table.from_batches(held), length)

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches, "text"):
        spans, kept = [], []
        for text, found in zip(block.column("text").cast(pa.binary()).to_pylist(), block.column("found").to_pylist()):
            text, merged = text or b"", []
            for span in sorted((f["start"], f["end"]) for f in found or []):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append([*span])
            edges = [0, *(x for span in merged for x in span), len(text)]
            spans.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(spans, kind), pa.array(kept, pa.binary())], ["id", "removed", "kept"])


def without_repeats(
    docs: DataFrame,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    crowded: int = 20_000,
    array_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Texts are read in the order of their ids, as UTF-8 bytes; strings never cross texts, overlaps
    count, and all strings are judged on the input. Returns (``id_col``, ``removed``: the spans taken
    out, ``kept``: the other bytes). Null texts are empty. Null ids come after all others. Texts that
    share an id are ordered by a hash; rows that repeat both id and text count as one text and get
    equal results. Other columns are ignored. ``length`` must exceed the anchor's 40 bytes.

    An anchor with more than ``crowded`` different segments is spread out: its windows are compared
    one by one through hashes. ``array_bytes`` bounds the text under a suffix array, together with it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    segments = keyed.mapInArrow(_segments(length), SEGMENT)
    place = F.struct("id", "key", "at")
    later = place != F.first(place).over(Window.partitionBy("anchor", "hash").orderBy("id", "key", "at"))
    same = Window.partitionBy("anchor").orderBy("hash", "id", "key", "at")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = cut_lineage(
        segments.withColumns(
            {
                "again": F.col("settled") | later,
                "mixed": F.first("hash").over(whole) != F.last("hash").over(whole),
                "crowded": F.count(F.lit(1)).over(whole) > crowded,
            }
        ).filter("again or mixed")
    )
    copies = shared.filter("again").select("id", "key", F.col("at").alias("start"), (F.col("at") + F.col("n") + length - 1).alias("end"))

    wanted = shared.filter("not again").groupBy("id", "key").agg(F.collect_set(F.struct("anchor", "at", "n", "crowded")).alias("wanted"))
    cut = cut_lineage(keyed.join(wanted, ["id", "key"]).mapInArrow(_cut_segments(length), "anchor long, id long, key long, at long, n int, segment binary"))
    found = cut.filter("segment is not null").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search(length, array_bytes), "id long, key long, start long, end long")
    later = place != F.first(place).over(Window.partitionBy("anchor").orderBy("id", "key", "at"))
    alone = cut.filter("segment is null").withColumn("later", later).filter("later").select("id", "key", F.col("at").alias("start"), (F.col("at") + length).alias("end"))

    spans = copies.union(found).union(alone).groupBy("id", "key").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    out = keyed.join(spans, ["id", "key"], "left").select("id", "text", "found").mapInArrow(_without, "id long, removed array<struct<start:long,end:long>>, kept binary")
    return out.select(F.when(F.col("id") < 2**63 - 1, F.col("id")).alias(id_col), "removed", "kept")


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes and digests of every document after repeated 100-byte strings are taken out."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
