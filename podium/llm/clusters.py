"""Centroid clustering of integer vectors over zone maps in Hilbert order.

Vectors are laid out along a Hilbert curve and cut into blocks of neighbours, each with the least and
the greatest value of every component. The distances from a centroid to such a box bound those to all
vectors in it, so a block is only compared with the centroids that can be nearest to one of its
vectors. The comparison itself is exact: all arithmetic is on integers. Blocks are written once and read
in every round; a round sends one count and one sum per centroid and component to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.tables import read_table
from podium.workspace import cut_lineage

#: Components stay below this size, so that squared distances fit into 64 bits.
LIMIT = 1 << 27
BLOCK_ROWS = 256
CURVE_BITS = 4
_BLOCK = "ids array<long>, vectors binary, low binary, high binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of every row of cell coordinates below ``2**bits``.

    Keys are rows of bytes whose lexicographic order is the curve's.
    """
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):  # undo the rotations of the inner cubes
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    planes = [(x >> level) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _integers(dims: int, scale: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column("vector")
            right = np.array([n == dims for n in lists.value_lengths().to_pylist()], bool)
            if not right.any():
                continue
            ids, lists = b.column("id").filter(pa.array(right)), lists.filter(pa.array(right))
            x = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
            with np.errstate(invalid="ignore", over="ignore"):
                x = np.floor(x * scale)
                kept = (np.abs(x) < LIMIT).all(1)  # false for null, NaN and infinite components
            vectors = [v.tobytes() for v in x[kept].astype("<i4")]
            yield pa.RecordBatch.from_arrays([ids.filter(pa.array(kept)), pa.array(vectors, pa.binary())], ["id", "v"])

    return run


def _matrix(column: pa.Array, dims: int, kind: str = "<i4") -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, dims)


def _moments(dims: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, squares = 0, np.zeros(dims), np.zeros(dims)
        for b in batches:
            x = _matrix(b.column("v"), dims).astype(float)
            n, total, squares = n + len(x), total + x.sum(0), squares + (x * x).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tolist()]), pa.array([squares.tolist()])], ["n", "total", "squares"])

    return run


def _curve(dims: int, centre: np.ndarray, spread: np.ndarray) -> Callable:
    """Add each vector's place on the curve; cells are cut around the mean of every component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = 1 << (CURVE_BITS - 1)
        for b in batches:
            if b.num_rows:
                cells = np.floor((_matrix(b.column("v"), dims) - centre) / spread * (half / 2)) + half
                keys = hilbert_keys(np.clip(cells, 0, 2 * half - 1), CURVE_BITS)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array([k.tobytes() for k in keys], pa.binary())], ["id", "v", "key"])

    return run


def _pack(dims: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for a in range(0, b.num_rows, BLOCK_ROWS):
                part = b.slice(a, BLOCK_ROWS)
                x = _matrix(part.column("v"), dims)
                box = [pa.array([m.tobytes()], pa.binary()) for m in (x, x.min(0), x.max(0))]
                yield pa.RecordBatch.from_arrays([pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())), *box], ["ids", "vectors", "low", "high"])

    return run


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector between ``low`` and ``high``."""
    below, above = low - centroids, centroids - high
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
    most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(1)
    return np.flatnonzero(least <= most.min())


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the first of equally near ones) and its squared distance."""
    if max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) < 1 << 21:  # floating point is exact here
        x, c = x.astype(float), centroids.astype(float)
        d = (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)
    else:
        d = np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)
    best = d.argmin(1)
    return best, d[np.arange(len(x)), best].astype(np.int64)


def _assigned(b: pa.RecordBatch, dims: int, centroids: np.ndarray) -> Iterator[tuple]:
    """For every block: its ids, vectors, clusters and distances."""
    for ids, v, low, high in zip(b.column("ids"), *(b.column(c).to_pylist() for c in ("vectors", "low", "high"))):
        x = np.frombuffer(v, "<i4").reshape(-1, dims).astype(np.int64)
        near = candidates(*(np.frombuffer(m, "<i4").astype(np.int64) for m in (low, high)), centroids)
        best, distance = nearest_centroids(x, centroids[near])
        yield ids, x, near[best], distance


def _sums(dims: int, centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), dims), np.int64)
        for b in batches:
            for _, x, cluster, _ in _assigned(b, dims, centroids):
                count += np.bincount(cluster, minlength=len(count))
                for c in np.unique(cluster):
                    total[c] += x[cluster == c].sum(0)
        some = np.flatnonzero(count)
        values = pa.array(np.concatenate([count[some, None], total[some]], 1).tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), values], ["cluster", "sums"])

    return run


def _labels(dims: int, centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, _, cluster, distance in _assigned(b, dims, centroids):
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def zone_maps(integers: DataFrame, dims: int) -> DataFrame:
    """Blocks of neighbouring vectors with their least and greatest components.

    Vectors are dealt to tasks by ranges of the curve; equal vectors are told apart by id and row,
    so that a crowd of copies is spread as well.
    """
    n, total, squares = 0, np.zeros(dims), np.zeros(dims)
    summed = integers.mapInArrow(_moments(dims), "n long, total array<double>, squares array<double>").agg(
        F.sum("n"), *[F.sum(F.get(c, F.lit(i))) for c in ("total", "squares") for i in range(dims)]
    )
    n, *moments = (v or 0 for v in summed.first())
    centre, squares = (np.array(m, float) / max(n, 1) for m in (moments[:dims], moments[dims:]))
    spread = np.sqrt(np.maximum(squares - centre**2, 1e-9))
    keyed = cut_lineage(integers.mapInArrow(_curve(dims, centre, spread), "id long, v binary, key binary").withColumn("row", F.monotonically_increasing_id()))
    return cut_lineage(keyed.repartitionByRange("key", "id", "row").sortWithinPartitions("key", "id", "row").select("id", "v").mapInArrow(_pack(dims), _BLOCK))


def cluster(
    vectors: DataFrame,
    k: int = 40,
    rounds: int = 5,
    dims: int = 64,
    scale: float = 256.0,
    seed: str = "2",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the vectors; return (``id_col``, ``cluster``, ``distance``) of each and the centroids.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the ``k`` vectors with
    the least SHA-256 of "``seed``:id"; each round replaces a centroid by the rounded-down mean of
    its vectors, and one without vectors stays. Distances are squared; equal ones go to the smaller
    number.

    Vectors that are null, of another length than ``dims``, or hold a null, non-finite or huge component
    (2**27 or more after scaling) take no part. Vectors without an id are clustered but never
    the first centroids. Repeated rows count as often as they stand; with fewer than ``k`` vectors
    there are fewer centroids; an empty table gives an empty result. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    integers = cut_lineage(rows.mapInArrow(_integers(dims, scale), "id long, v binary"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = integers.filter("id is not null").select("v", hashed.alias("hash")).orderBy("hash", "v").limit(k).collect()
    centroids = np.array([np.frombuffer(r.v, "<i4") for r in first], np.int64).reshape(-1, dims)
    if not len(centroids):
        return integers.limit(0).select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids

    blocks = zone_maps(integers, dims)
    for _ in range(rounds):
        parts = blocks.mapInArrow(_sums(dims, centroids), "cluster int, sums array<long>").select("cluster", F.posexplode("sums"))
        found: dict[int, dict[int, int]] = {}
        for r in parts.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect():  # k * dims rows
            found.setdefault(r.cluster, {})[r.pos] = int(r.total)
        for c, sums in found.items():
            centroids[c] = [sums[i + 1] // sums[0] for i in range(dims)]
    labelled = blocks.mapInArrow(_labels(dims, centroids), "id long, cluster int, distance long")
    return labelled.withColumnRenamed("id", id_col), centroids


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with the summed distances and a digest of its centroid."""
    labelled, centroids = cluster(read_table(spark, tables_dir, "embeddings"))
    labelled = cut_lineage(labelled)
    sums = {r.cluster: int(r.total) for r in labelled.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # one row per centroid
