"""Models learnt from every labelled text of a table.

The texts are dealt into parts by a hash of their ids. In each round every task goes on from the same
weights with its own part, block by block, and the weights that the tasks reach are averaged. So neither
a task nor the caller holds more than a block of texts and the weights, however many texts are labelled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LANES = 8


def deal(texts: DataFrame, label_col: str, id_col: str, text_col: str, part_size: int, labels: DataFrame | None = None) -> tuple[DataFrame, int, int]:
    """(``label``, ``text``) of all rows with a label, kept on disk in parts of about ``part_size`` rows.

    The labels may stand in a table of their own, ``labels``, with the ids of the texts. Both are then dealt by
    id and meet in their part, so that every text is shuffled once. Also returns the numbers of rows and of
    parts. The caller unpersists the rows.
    """
    named = [F.col(id_col).alias("id"), F.col(text_col).alias("text")]
    label = F.col(label_col).cast("float").alias("label")
    if labels is None:
        rows = texts.filter(F.col(label_col).isNotNull()).select(*named, label)
        n = rows.count()
    else:
        rows = texts.select(*named)
        marks = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("marked"), label)
        n = rows.join(marks, F.col("id") == F.col("marked")).count()
    parts = max(1, -(-n // part_size))
    if labels is None:
        dealt = rows.repartition(parts, F.xxhash64("id"))
    else:
        met = rows.repartition(parts, "id").join(marks.repartition(parts, "marked"), F.col("id") == F.col("marked"))
        dealt = met.coalesce(parts)  # a join may have raised a small number of parts
    dealt = dealt.withColumn("draw", F.xxhash64("id")).sortWithinPartitions("draw", "text").select("label", "text")
    return dealt.persist(StorageLevel.DISK_ONLY), n, parts


def sum_of_parts(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``work`` makes of each part.

    Each array is cut into rows of a few numbers. Those that are not all zero are added up by their place, so
    the caller receives one array, however many parts there are.
    """
    lanes = [f"v{k}" for k in range(_LANES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = work(batches).astype(np.float32)
        grid = np.append(array, np.zeros(-len(array) % _LANES, np.float32)).reshape(-1, _LANES)
        used = grid.any(1)
        used[-1:] = True  # tells the length
        at = np.flatnonzero(used)
        sizes = np.full(len(at), len(array))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sizes), *(pa.array(v) for v in grid[at].T.copy())], ["at", "size", *lanes])

    pieces = rows.mapInArrow(run, "at long, size long, " + ", ".join(f"{v} float" for v in lanes))
    sums = pieces.groupBy("at").agg(F.max("size").alias("size"), *[F.sum(v).cast("float").alias(v) for v in lanes]).toArrow()
    total = np.zeros((-(-pc.max(sums["size"]).as_py() // _LANES), _LANES))
    total[sums["at"].to_numpy()] = np.stack([sums[v].to_numpy() for v in lanes], axis=1)
    return total.ravel()[: pc.max(sums["size"]).as_py()]


def pack(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.ravel(a) for a in arrays]).astype(np.float32)


def unpack(flat: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    cuts = np.cumsum([a.size for a in like])[:-1]
    return [part.reshape(a.shape).astype(np.float32) for part, a in zip(np.split(flat, cuts), like)]


def averaged_round(rows: DataFrame, weights: np.ndarray, learn: Callable[[np.ndarray, Iterator[pa.RecordBatch]], tuple[np.ndarray, int]]) -> np.ndarray:
    """One round: ``learn`` gives each part's new weights and its number of texts, by which they are averaged.

    The parts send how far they moved, which is mostly zeros, and zeros are not sent.
    """
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def work(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        reached, n = learn(shared.value, batches)
        return np.append((reached - shared.value) * n, n)

    total = sum_of_parts(rows, work)
    shared.destroy()
    return (weights + total[:-1] / total[-1]).astype(np.float32)
