"""Nearest vectors by inner product, with a neighbour graph built by NN-descent.

Equal vectors are one node of the graph. The graph starts from vectors that lie side by side along
random directions. Then, again and again, each node brings its neighbours and the nodes that it is a
neighbour of together in a join, and these propose one another: a neighbour of a neighbour is likely
a neighbour. Queries walk the finished graph greedily, always opening the nearest nodes seen so far.

The graph is built on coarse vectors (a byte for each component, and a scale for each vector) of equal
length: one more component makes up for the differences. Results are scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.sources.tables import read_table
from podium.workspace import cut_lineage

NEAR = "node long, ids array<long>, scores array<float>"


def _lists(column: pa.Array) -> list[np.ndarray]:
    """Rows of a list column as arrays; nested lists are joined."""
    ends = None
    while pa.types.is_list(column.type):
        own = column.offsets.to_numpy() - column.offsets[0].as_py()
        ends = own if ends is None else own[ends]
        column = column.flatten()
    flat = column.to_numpy(zero_copy_only=False)
    return [flat[a:b] for a, b in zip(ends, ends[1:])]


def _near(nodes: list, ids: list[np.ndarray], scores: list[np.ndarray], name: str = "node") -> pa.RecordBatch:
    def packed(parts: list[np.ndarray], kind: type) -> pa.Array:
        flat = np.concatenate(parts) if parts else np.zeros(0)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int32)), pa.array(flat.astype(kind)))

    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), packed(ids, np.int64), packed(scores, np.float32)], [name, "ids", "scores"])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best different ids."""
    ids, first = np.unique(ids, return_index=True)
    scores = scores[first]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _propose(ids: np.ndarray, vectors: np.ndarray, worst: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each member of a neighbourhood, up to ``k`` others nearer than the worst it has."""
    half = (vectors * vectors).sum(1) / 2
    scores = vectors @ vectors.T - half[:, None] - half
    np.fill_diagonal(scores, -np.inf)
    k = min(k, len(ids) - 1)
    best = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
    for i, row in enumerate(best):
        row = row[scores[i, row] > worst[i]]
        if len(row):
            yield ids[i], ids[row], scores[i, row]


def _vectors(column: pa.Array) -> np.ndarray:
    """Coarse vectors as floats: the components, each times the vector's scale, and the added one."""
    rows = column.to_pylist()
    raw = np.frombuffer(b"".join(rows), np.int8).reshape(len(rows), -1)
    out = raw[:, :-7].astype(np.float32)
    scale, added = raw[:, -8:].copy().view(np.float32).T
    out *= scale[:, None]
    out[:, -1] = added
    return out


def _side_by_side(k: int, chunk: int = 128) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, chunk):
                rows = batch.slice(max(0, min(a, batch.num_rows - chunk)), chunk)
                found = list(_propose(rows["node"].to_numpy(), _vectors(rows["vector"]), np.full(rows.num_rows, -np.inf), k))
                yield _near(*(list(x) for x in zip(*found))) if found else _near([], [], [])

    return run


def _meet(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            ids, worst = _lists(batch["ids"]), _lists(batch["worst"])
            for i, members in enumerate(batch["vectors"]):
                found += _propose(ids[i], _vectors(members.values), worst[i], k)
            yield _near(*(list(x) for x in zip(*found))) if found else _near([], [], [])

    return run


def _merge(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best = [_best(i, s, k) for i, s in zip(_lists(batch["ids"]), _lists(batch["scores"]))]
                yield _near(batch[0].to_pylist(), [b[0] for b in best], [b[1] for b in best], batch.schema.names[0])

    return run


def merged(lists: DataFrame, k: int, by: str = "node") -> DataFrame:
    """The ``k`` best entries over all lists of a node."""
    together = lists.groupBy(by).agg(F.collect_list("ids").alias("ids"), F.collect_list("scores").alias("scores"))
    return together.mapInArrow(_merge(k), NEAR.replace("node", by, 1))


def meetings(graph: DataFrame, vectors: DataFrame, degree: int) -> DataFrame:
    """Bring each node's neighbours together, and up to ``degree`` nodes that it is a neighbour of.

    ``worst`` is the score that a proposal to a member must exceed.
    """
    out = graph.select("node", F.explode("ids").alias("member"))
    turn = Window.partitionBy("member").orderBy(F.xxhash64("node", "member"))
    back = out.withColumn("nth", F.row_number().over(turn)).filter(F.col("nth") <= degree).select(F.col("member").alias("node"), F.col("node").alias("member"))
    worst = F.when(F.size("scores") >= degree, F.element_at("scores", -1)).otherwise(float("-inf")).cast("float")
    members = vectors.join(graph.select("node", worst.alias("worst")), "node").select(F.col("node").alias("member"), "vector", "worst")
    return (
        out.union(back)
        .distinct()
        .join(members, "member")
        .groupBy("node")
        .agg(F.collect_list("member").alias("ids"), F.collect_list("vector").alias("vectors"), F.collect_list("worst").alias("worst"))
    )


def neighbour_graph(vectors: DataFrame, degree: int = 24, rounds: int = 6, starts: int = 3, proposals: int = 8) -> DataFrame:
    """Approximate nearest neighbours of every node: (``node``, ``ids``, ``scores``), nearest first.

    ``vectors`` holds (``node``, ``vector``, ``lines``: places along random directions).
    """
    parts = [vectors.repartitionByRange(F.col("lines")[i], "node").sortWithinPartitions(F.col("lines")[i], "node").select("node", "vector").mapInArrow(_side_by_side(degree), NEAR) for i in range(starts)]
    lists = parts[0]
    for part in parts[1:]:
        lists = lists.union(part)
    graph = cut_lineage(merged(lists, degree))
    for _ in range(rounds):
        graph = cut_lineage(merged(graph.union(meetings(graph, vectors, degree).mapInArrow(_meet(proposals), NEAR)), degree))
    return graph


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            wanted, least, ids, out = _vectors(batch["wanted"]), batch["least"].to_numpy(), _lists(batch["ids"]), []
            for i, members in enumerate(batch["vectors"]):
                scores = _vectors(members.values) @ wanted[i]
                nearer = np.flatnonzero(scores > least[i])
                out.append((ids[i][nearer], scores[nearer]))
            yield _near(batch["query"].to_pylist(), [o[0] for o in out], [o[1] for o in out], "query")


def walk(queries: DataFrame, graph: DataFrame, vectors: DataFrame, degree: int, beam: int = 480, opened: int = 120, rounds: int = 5) -> DataFrame:
    """Search the graph from each query's own node: (``query``, ``ids``, ``scores``), nearest first.

    ``queries`` holds (``query``: a node, ``wanted``: its coarse vector for searching). Each round
    opens the ``opened`` nearest nodes of the ``beam`` that have not been opened yet.
    """
    hoods = cut_lineage(meetings(graph, vectors, degree).select("node", "ids", "vectors"))
    state = queries.select("query", F.array("query").alias("ids"), F.array(F.lit(0.0).cast("float")).alias("scores"), F.array().cast("array<long>").alias("done"))
    for _ in range(rounds):
        turn = state.withColumn("next", F.slice(F.array_except("ids", "done"), 1, opened))
        least = F.when(F.size("scores") >= beam, F.element_at("scores", -1)).otherwise(float("-inf")).cast("float")
        front = turn.select("query", least.alias("least"), F.explode("next").alias("node")).join(queries, "query")
        seen = front.join(hoods, "node").select("query", "wanted", "least", "ids", "vectors").mapInArrow(_open, NEAR.replace("node", "query", 1))
        done = turn.select("query", F.concat("done", "next").alias("done"))
        state = cut_lineage(merged(seen.union(turn.select("query", "ids", "scores")), beam, "query").join(done, "query"))
    return state.select("query", "ids", "scores")


def _coarse(length: float, starts: int) -> Callable:
    """Coarse vectors of equal length, the same without the added part, and places along lines.

    The added component is stored as what it lacks of the full length. Distances stay the same, and
    those between short vectors are not lost beside a very long one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.stack(_lists(batch["vector"])).astype(np.float64) / length
                squares = (x * x).sum(1)
                lacking = squares / (1 + np.sqrt(np.maximum(1 - squares, 0)))
                lines = x @ np.random.default_rng(23).normal(size=(x.shape[1], starts))
                scale = np.maximum(np.abs(x).max(1) / 127, 1e-37)
                near = np.rint(x / scale[:, None]).astype(np.int8)
                coarse = [np.column_stack([near, np.column_stack([scale, part]).astype(np.float32).view(np.int8)]) for part in (lacking, 0 * lacking)]
                yield pa.RecordBatch.from_arrays(
                    [batch["node"], *[pa.array([v.tobytes() for v in c], pa.binary()) for c in coarse], pa.array(lines.tolist(), pa.list_(pa.float64()))],
                    ["node", "vector", "wanted", "lines"],
                )

    return run


def inner_product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda t, x: t + x)


def nearest(
    table: DataFrame,
    queries: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    degree: int = 24,
    beam: int = 480,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``queries`` selects.

    Returns (``query_id``, ``rank`` from 1, ``id_col``, ``score``), ties to the smaller id; a query is
    no result of its own, and where there are fewer rows than ``k`` all are returned. The search is
    approximate, scores are exact. Left out are null ids and vectors that are null, all zero, hold a
    null or non-finite component, or differ in size from most. Of rows that repeat an id, the one
    with the least vector counts. Other columns are ignored.
    """
    finite = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = table.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).filter(finite & F.exists(vector_col, lambda x: x != 0))
    one = usable.groupBy(F.col(id_col).alias("id")).agg(F.min(vector_col).alias("vector"))
    one = cut_lineage(one.join(F.broadcast(one.agg(F.mode(F.size("vector")).alias("size"))), F.size("vector") == F.col("size")).select("id", "vector"))

    nodes = cut_lineage(one.groupBy("vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")))
    longest = nodes.agg(F.max(inner_product("vector", "vector"))).first()[0]
    result = "query_id long, rank int, vec_id long, score double".replace("vec_id", id_col)
    if longest is None:
        return table.sparkSession.createDataFrame([], result)
    vectors = cut_lineage(nodes.select("node", "vector").mapInArrow(_coarse(longest**0.5, 3), "node long, vector binary, wanted binary, lines array<double>"))

    # Copies of a vector share their results: only the first k + 1 of them can be among anyone's nearest.
    members = one.join(nodes.filter("copies > 1").select("vector", "node"), "vector").select("id", "node")
    members = cut_lineage(members.union(nodes.filter("copies = 1").select(F.col("node").alias("id"), "node")))
    first = members.withColumn("nth", F.row_number().over(Window.partitionBy("node").orderBy("id"))).filter(F.col("nth") <= k + 1)
    asked = cut_lineage(members.join(table.filter(queries).select(F.col(id_col).alias("id")).distinct(), "id"))

    graph = neighbour_graph(vectors, degree)
    starts = asked.select(F.col("node").alias("query")).distinct().join(vectors.select(F.col("node").alias("query"), "wanted"), "query")
    found = walk(starts, graph, vectors, degree, beam).select("query", F.explode(F.array_union("ids", F.array("query"))).alias("node"))
    a = nodes.join(starts.select(F.col("query").alias("node")), "node", "left_semi").select(F.col("node").alias("query"), F.col("vector").alias("query_vector"))
    b = nodes.select("node", F.col("vector").alias("node_vector"))
    # The longest vectors are near to many queries, but far from all others in the graph: every query tries them.
    long = cut_lineage(b.orderBy(F.desc(inner_product("node_vector", "node_vector")), "node").limit(degree))
    tried = found.join(F.broadcast(long), "node", "left_anti").join(b, "node").join(a, "query")
    score = inner_product("query_vector", "node_vector").alias("score")
    scored = tried.select("query", "node", score).join(first.select("node", "id"), "node").select("query", "id", "score")
    scored = scored.union(a.crossJoin(F.broadcast(long.join(first.select("node", "id"), "node"))).select("query", "id", score))
    order = [F.desc("score"), F.asc("id")]
    best = scored.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("nth") <= k + 1)
    lists = cut_lineage(best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("nth", "id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    own = asked.select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(lists, "query")
    return own.select("query_id", F.posexplode(others).alias("at", "x")).select("query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias(id_col), F.col("x.score").alias("score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
