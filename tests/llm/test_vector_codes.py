"""Fitted codebooks and codes against plain Lloyd rounds over all vectors."""

import numpy as np

from immostar.llm import vector_codes
from immostar.llm.vector_codes import cover_tree, nearest, squared, vector_codes as coded


def plain_codes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = np.floor(points * 4096).astype(np.int64).reshape(len(points), 8, -1)
    books = parts[:16].swapaxes(0, 1).copy()
    find = lambda: np.array([((parts[:, p, None] - books[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(8)])
    for _ in range(6):
        for p, labels in enumerate(find()):
            for k in set(labels.tolist()):
                books[p, k] = parts[labels == k, p].sum(axis=0) // (labels == k).sum()
    labels = find()
    return labels, sum(((parts[:, p] - books[p][labels[p]]) ** 2).sum(axis=1) for p in range(8)), books


def test_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 300)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (9, 24))
    points = (centres[rng.integers(0, 9, 900)] + rng.normal(0, 0.02, (900, 24))).astype(np.float32).astype(float)
    points[200:500] = points[7]  # a vector with many copies
    rows = [(i, f"n{i}", "x", p.tolist()) for i, p in enumerate(points)]
    odd = [None, [], [0.1] * 7, [0.1] * 16, [None] + [0.1] * 23, [float("nan")] + [0.1] * 23, [float("-inf")] + [0.1] * 23]
    rows += [(1000 + i, None, "x", v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, name string, code string, embedding array<double>")
    found, books = coded(table.repartition(5))
    assert found.columns == ["vec_id", "name", "code", "error"]
    labels, error, expected = plain_codes(points)
    assert (books == expected).all()
    assert sorted(map(tuple, found.collect())) == [(i, f"n{i}", "".join(f"{k:02x}" for k in labels[:, i]), int(error[i])) for i in range(900)]


def test_few_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    two, _ = coded(spark.createDataFrame([(None, [1.0] * 8), (5, [2.0] * 8), (5, [2.0] * 8)], kind))
    assert sorted((r.vec_id or 0, r.code, r.error) for r in two.collect()) == [(0, "02" * 8, 0), (5, "00" * 8, 0), (5, "00" * 8, 0)]
    assert coded(spark.createDataFrame([], kind))[0].collect() == []


def test_cover_tree_keeps_its_promises():
    points = np.random.default_rng(1).integers(-3000, 3000, (2000, 4))
    order, nodes = cover_tree(points)
    assert sorted(order.tolist()) == list(range(2000))
    own = points[order]
    for first, end, reach, child, last in nodes.tolist():
        assert squared(own[first:end], own[first : first + 1]).max() <= reach
        if last:
            children = nodes[child:last]
            assert children[0, 0] == first and children[-1, 1] == end and (children[1:, 0] == children[:-1, 1]).all()
            between = squared(own[children[:, 0]], own[children[:, 0]]) + np.eye(len(children)) * reach
            assert (4 * between > reach).all()  # centres lie more than half the size apart
    entries = points[:16]
    labels, whole = nearest(own, nodes, entries)
    assert (labels == squared(own, entries).argmin(axis=1)).all()
    near = points // 100 + np.repeat([[0], [100_000]], 1000, axis=0)
    order, nodes = cover_tree(near)
    labels, whole = nearest(near[order], nodes, near[[0, 1000]])
    assert (whole[:, 2] - whole[:, 1]).sum() == 2000  # distant groups go as wholes
