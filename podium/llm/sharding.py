"""Balanced shards by sampled splitters.

Documents are ordered by (hash of the text, id), so equal texts are neighbours and no single key is
hot. A sample that favours large documents gives the splitters of many small key ranges; exact byte
counts per range then place the shard boundaries. A range that holds a boundary is overfull for one
shard and is divided again between its own documents until each boundary lies between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.sources.tables import read_table
from podium.workspace import cut_lineage

RANGE_BYTES = 32 << 20


def size_weighted_splitters(keyed: DataFrame, total: int, ranges: int, per_range: int = 20) -> list[tuple[int, int]]:
    """``ranges - 1`` quantile keys of a sample in which a document's chance follows its size.

    The sample holds about ``ranges * per_range`` keys, whatever the table's size.
    """
    if ranges < 2 or total <= 0:
        return []
    chance = F.col("size") * (ranges * per_range / total)
    draw = F.pmod(F.xxhash64(F.lit(17), "tie"), F.lit(1 << 30)) / float(1 << 30)
    sample = sorted((r.key, r.tie) for r in keyed.filter(draw < chance).select("key", "tie").collect())
    picks = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []
    return sorted(set(picks))


def range_of(splitters: list[tuple[int, int]]):
    """Column function giving the number of splitters at or below a (key, tie) pair."""
    keys = np.array([k for k, _ in splitters], np.int64)
    ties = np.array([t for _, t in splitters], np.int64)

    @F.pandas_udf("int")
    def place(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for key, tie in parts:
            k, t = key.to_numpy(), tie.to_numpy()
            low, high = np.searchsorted(keys, k, "left"), np.searchsorted(keys, k, "right")
            for i in np.flatnonzero(low < high):  # splitters inside a group of equal texts
                low[i] += np.searchsorted(ties[low[i] : high[i]], t[i], "right")
            yield pd.Series(low.astype(np.int32))

    return place


def shard(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Deal documents into ``shards`` contiguous key ranges of nearly equal size in bytes.

    Returns (``id_col``, ``size``, ``text_crc32``, ``shard``, ``slot``). A document's size is the
    length of its UTF-8 text plus 1 (a null text counts as empty), so shards differ by less than
    two documents. Slots number a shard's documents from 0 without gaps, in key order. Equal texts
    stay together except where a shard ends inside their group. Repeated ids keep all their rows;
    an empty table gives an empty result; other columns are ignored.
    """
    binary = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    keyed = cut_lineage(
        docs.select(
            F.col(id_col),
            (F.octet_length(binary) + 1).cast("long").alias("size"),
            F.crc32(binary).alias("text_crc32"),
            F.xxhash64(binary).alias("key"),
            F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("tie"),
        )
    )
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first().n
    splitters = size_weighted_splitters(keyed, total, max(8 * shards, -(-total // range_bytes)))
    ranged = cut_lineage(keyed.withColumn("range", range_of(splitters)("key", "tie")))

    # Within a range, running totals in key order; before it, the totals of earlier ranges.
    sums = {r["range"]: (r.n, r.size) for r in ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).collect()}
    before, at = [], 0
    for k in range(len(splitters) + 1):
        before.append((k, at))
        at += sums.get(k, (0, 0))[1]
    offsets = F.broadcast(docs.sparkSession.createDataFrame(before, "range int, bytes_before long"))  # one row per range
    in_order = Window.partitionBy("range").orderBy("key", "tie", "size")
    placed = ranged.join(offsets, "range").withColumns(
        {
            "row": F.row_number().over(in_order),
            "upto": F.col("bytes_before") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    # A document belongs to the shard in which its middle byte falls.
    middle = F.col("upto") - F.col("size") / 2
    placed = cut_lineage(
        placed.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int")).select(
            id_col, "size", "text_crc32", "shard", "range", "row"
        )
    )
    first, seen = [], {}
    pieces = placed.groupBy("shard", "range").agg(F.min("row").alias("low"), F.count(F.lit(1)).alias("n")).collect()
    for r in sorted(pieces, key=lambda r: (r.shard, r["range"])):
        first.append((r.shard, r["range"], seen.get(r.shard, 0) - r.low))
        seen[r.shard] = seen.get(r.shard, 0) + r.n
    slots = F.broadcast(docs.sparkSession.createDataFrame(first, "shard int, range int, shift long"))
    return placed.join(slots, ["shard", "range"]).select(
        id_col, "size", "text_crc32", "shard", (F.col("row") + F.col("shift")).cast("long").alias("slot")
    )


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes."""
    return shard(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
