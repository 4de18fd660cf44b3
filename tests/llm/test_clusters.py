"""Centroid clustering against plain integer arithmetic over all pairs."""

import hashlib

import numpy as np

from podium.llm import clusters


def plain(rows, k, rounds, dims):
    """Clusters of (id, vector) rows, comparing every vector with every centroid."""
    x = np.array([[int(np.floor(256 * float(c))) for c in v] for _, v in rows]).reshape(-1, dims)
    order = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), n) for n, (i, _) in enumerate(rows) if i is not None)
    centroids = x[[n for _, n in order[:k]]]
    for last in [False] * rounds + [True]:
        d = ((x[:, None] - centroids[None]) ** 2).sum(2)
        best = d.argmin(1)
        if not last:
            for c in set(best.tolist()):
                centroids[c] = [int(s) // int((best == c).sum()) for s in x[best == c].sum(0)]
    return sorted((i if i is not None else -1, int(b), int(dd[b])) for (i, _), b, dd in zip(rows, best, d)), centroids


def test_neighbours_on_the_curve_touch():
    for dims, bits in [(2, 3), (3, 2), (4, 2)]:
        side = 1 << bits
        cells = np.stack(np.meshgrid(*[np.arange(side)] * dims, indexing="ij"), -1).reshape(-1, dims)
        keys = [k.tobytes() for k in clusters.hilbert_keys(cells, bits)]
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_clusters_equal_all_comparisons(spark):
    r = np.random.default_rng(1)
    x = np.concatenate([r.normal(c, 0.2, (150, 8)) for c in (-1, 0, 2)]).astype(np.float32)
    x[50:120] = x[50]  # many copies
    x[7] *= 3000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5, x[5].tolist()), (None, x[9].tolist())]
    odd = [(900, None), (901, [1.0] * 7), (902, [None] + [1.0] * 7), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (905, []), (906, [1e30] * 8)]
    table = spark.createDataFrame([(i, v, "a", 1) for i, v in rows + odd], "vec_id long, embedding array<float>, cluster string, id int")
    got, centroids = clusters.cluster(table, k=12, rounds=3, dims=8)
    wanted, expected = plain(rows, 12, 3, 8)
    assert sorted((-1 if g.vec_id is None else g.vec_id, g.cluster, g.distance) for g in got.collect()) == wanted
    assert (centroids == expected).all()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    got, centroids = clusters.cluster(table, dims=2)
    assert {(r.vec_id, r.cluster, r.distance) for r in got.collect()} == {(1, 0, 0), (2, 0, 0)} and len(centroids) == 2
    assert clusters.cluster(table.limit(0), dims=2)[0].count() == 0


def test_a_box_keeps_every_nearest_centroid():
    r = np.random.default_rng(2)
    for _ in range(50):
        x, c = r.integers(-9, 9, (30, 3)), r.integers(-9, 9, (12, 3))
        near = clusters.candidates(x.min(0), x.max(0), c)
        assert set(clusters.nearest_centroids(x, c)[0]) <= set(near.tolist())
