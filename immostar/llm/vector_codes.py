"""Short codes for vectors: each part of a vector is replaced by the number of
the nearest entry in a codebook for that part.

The codebooks are fitted by Lloyd's rounds. Every block of vectors gets one
cover tree for each part, once: a node is a ball around one of its points, its
children are balls of half the size whose centres lie more than that apart,
and the points of a subtree lie side by side with cumulative sums. In each
round a node goes to an entry as a whole where the triangle inequality allows no other
answer; only the others descend, at the leaves to exact comparisons. Copies
share a ball of radius zero, so a vector repeated a million times costs one
comparison for each block.

Vectors are whole numbers (``floor(4096 * x)``), so sums and distances are
exact and the codebooks don't depend on how the rows are dealt. What a round
brings to Spark's driver is the codebooks alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.sources.scratch import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
BLOCK = 4096
LEAF = 32
CENTRES = 64  # looked at together while a tree grows
#: Scaled components stay within this, so that distances are exact.
LIMIT = 1 << 20

_TREES = pa.list_(pa.struct([(name, pa.binary()) for name in ("points", "places", "nodes")]))
_HEX = np.array([f"{i:02x}".encode() for i in range(256)])


def scaled(values: np.ndarray) -> np.ndarray:
    """Components as whole numbers."""
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LIMIT, LIMIT).astype(np.int64)


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry. Floating-point products
    are exact here: all sums are whole numbers below 2**53."""
    one, two = points.astype(np.float64), entries.astype(np.float64)
    return (one**2).sum(axis=1)[:, None] - 2 * one @ two.T + (two**2).sum(axis=1)


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``order`` lays the points so that each subtree is one stretch that begins
    with its centre. Each row of ``nodes`` is (first, end, squared radius, first
    child, end of the children), the root first."""
    order = np.arange(len(points))
    nodes = [[0, len(points), int(squared(points, points[:1]).max()), 0, 0]]
    at = 0
    while at < len(nodes):
        lo, hi, reach, _, _ = nodes[at]
        if hi - lo > LEAF and reach:
            own = order[lo:hi]
            place, far = np.empty(hi - lo, np.int64), np.empty(hi - lo, np.int64)
            left, children = np.arange(hi - lo), 0
            while len(left):
                # Take the next points in turn; one that no earlier centre covers is a centre.
                away = squared(points[own[left]], points[own[left[:CENTRES]]])
                near, centres, covered = 4 * away <= reach, [], np.zeros(min(CENTRES, len(left)), bool)
                for i in range(len(covered)):
                    if not covered[i]:
                        centres.append(i)
                        covered |= near[: len(covered), i]
                near = near[:, centres]
                first, done = near.argmax(axis=1), near.any(axis=1)
                place[left[done]] = children + first[done]
                far[left[done]] = away[:, centres][done, first[done]]
                children += len(centres)
                left = left[~done]
            turn, sizes = np.argsort(place, kind="stable"), np.bincount(place)
            order[lo:hi] = own[turn]
            starts = np.cumsum(sizes) - sizes
            radii = np.maximum.reduceat(far[turn], starts)
            nodes[at][3:] = len(nodes), len(nodes) + children
            nodes.extend([lo + s, lo + s + n, r, 0, 0] for s, n, r in zip(starts.tolist(), sizes.tolist(), radii.tolist()))
        at += 1
    return order, np.array(nodes, np.int64)


def nearest(points: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each of the ``points`` (in tree order), and the
    stretches (entry, first, end) that were assigned whole."""
    labels, whole = np.empty(len(points), np.int64), []
    front = np.zeros(1, np.int64)
    while len(front):
        own = nodes[front]
        away = squared(points[own[:, 0]], entries)
        best, each = away.argmin(axis=1), np.arange(len(front))
        reach = np.sqrt(away)
        first = reach[each, best]
        reach[each, best] = np.inf
        # The margin is far above the rounding of the roots.
        sure = first + 2 * np.sqrt(own[:, 2]) < reach.min(axis=1) - 1e-4
        whole.append(np.column_stack([best, own[:, :2]])[sure])
        parted = ~sure & (own[:, 4] > 0)
        exact = own[~sure & ~parted]
        rows = _stretches(exact[:, 0], exact[:, 1])
        labels[rows] = squared(points[rows], entries).argmin(axis=1)
        front = _stretches(own[parted, 3], own[parted, 4])
    found = np.concatenate(whole)
    labels[_stretches(found[:, 1], found[:, 2])] = np.repeat(found[:, 0], found[:, 2] - found[:, 1])
    return labels, found


def _stretches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the stretches ``start:end``, one after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _blocks(vectors: DataFrame, kept: Sequence[str], width: int) -> DataFrame:
    """One row for each block of vectors: the kept columns as lists, and in
    ``trees`` for each part its points in tree order, the order, and the nodes."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(lo, BLOCK)
                rows = scaled(batch.column("vector").flatten().to_numpy(zero_copy_only=False)).reshape(batch.num_rows, PARTS, width)
                trees = []
                for part in range(PARTS):
                    order, nodes = cover_tree(rows[:, part])
                    points = rows[order, part]
                    trees.append({"points": points.astype("<i4").tobytes(), "places": order.astype("<i4").tobytes(), "nodes": nodes.astype("<i8").tobytes()})
                lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(c)) for c in kept]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([trees], _TREES)], [*kept, "trees"])

    lists = [f"{c} array<{vectors.schema[c].dataType.simpleString()}>" for c in kept]
    return vectors.mapInArrow(plant, ", ".join([*lists, "trees array<struct<points: binary, places: binary, nodes: binary>>"]))


def _grown(trees: list[dict], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for tree in trees:
        points = np.frombuffer(tree["points"], "<i4").reshape(-1, width).astype(np.int64)
        yield points, np.frombuffer(tree["places"], "<i4"), np.frombuffer(tree["nodes"], "<i8").reshape(-1, 5)


def _sums(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """For each part and entry the number and the sum of its points."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for trees in batch.column("trees").to_pylist():
                for part, (points, _, nodes) in enumerate(_grown(trees, width)):
                    labels, whole = nearest(points, nodes, books[part])
                    running = np.zeros((len(points) + 1, width + 1), np.int64)
                    np.cumsum(points, axis=0, out=running[1:, 1:])
                    running[:, 0] = np.arange(len(running))
                    np.add.at(total[part], whole[:, 0], running[whole[:, 2]] - running[whole[:, 1]])
                    single = np.ones(len(points), bool)
                    single[_stretches(whole[:, 1], whole[:, 2])] = False
                    np.add.at(total[part], labels[single], np.insert(points[single], 0, 1, axis=1))
        part, entry = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, *total[part, entry].T)], ["part", "entry", *columns])

    columns = [f"s{i}" for i in range(width + 1)]
    found = blocks.select("trees").mapInArrow(add, ", ".join(f"{c} long" for c in ("part", "entry", *columns)))
    return found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in columns])


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(vectors: DataFrame, vector: str = "embedding", by: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to the column ``vector`` and code every row with them.

    Returns the rows' other columns (but for any named ``code`` or ``error``) with
    ``code`` (the number of each part's entry, two hex digits each) and ``error``
    (squared distances from the entries, summed over the parts), and the
    codebooks as an array of parts, entries and components.

    The first entries are the parts of the ``ENTRIES`` rows with the smallest
    ``by``, or of all rows if there are fewer; equal distances go to the
    earlier entry, and an entry that nothing uses stays. Rows with a null ``by``
    are coded too and come last; of equal ones the smaller vector comes first.
    Components beyond 256 count as 256.

    Rows are left out if their vector is null, holds a null or a non-finite
    component, has a length that is no multiple of ``PARTS``, or differs in length from the
    first that is left."""
    columns = [c for c in vectors.columns if c not in (vector, "code", "error")]
    kept = [f"kept{i}" for i in range(len(columns))]
    values = F.col(f"`{vector}`")
    sound = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    usable = vectors.where(sound & (F.size(values) > 0) & (F.size(values) % PARTS == 0))
    order = [F.col(f"`{by}`").asc_nulls_last(), values]
    first = usable.orderBy(*order).limit(ENTRIES).select(values.alias("v")).collect()
    size = len(first[0].v) if first else PARTS
    usable = usable.where(F.size(values) == size)
    if any(len(r.v) != size for r in first):
        first = usable.orderBy(*order).limit(ENTRIES).select(values.alias("v")).collect()
    width = size // PARTS
    books = scaled(np.array([r.v for r in first])).reshape(len(first), PARTS, width).swapaxes(0, 1).copy()

    rows = usable.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(columns, kept)], values.alias("vector"))
    blocks = stored(_blocks(rows, kept, width), "cover-trees")
    for _ in range(ROUNDS if first else 0):
        for part, entry, n, *total in _sums(blocks, books).collect():
            books[part, entry] = [x // n for x in total]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch.column("trees").to_pylist()):
                others = [batch.column(k).slice(i, 1).flatten() for k in kept]
                n = len(trees[0]["places"]) // 4
                names, error = np.empty((n, PARTS), "S2"), np.zeros(n, np.int64)
                for part, (points, places, nodes) in enumerate(_grown(trees, width)):
                    labels, _ = nearest(points, nodes, books[part])
                    names[places, part] = _HEX[labels]
                    error[places] += ((points - books[part][labels]) ** 2).sum(axis=1)
                codes = pa.array(names.view(f"S{2 * PARTS}").ravel().astype(f"U{2 * PARTS}"))
                yield pa.RecordBatch.from_arrays([*others, codes, pa.array(error)], [*kept, "code", "error"])

    kinds = [f"{k} {rows.schema[k].dataType.simpleString()}" for k in kept]
    return blocks.mapInArrow(code, ", ".join([*kinds, "code string", "error long"])).toDF(*columns, "code", "error"), books


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and that of all vectors
    with the same label."""
    found, books = vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding"))
    found = stored(found, "vector-codes")
    errors = found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    joined = found.join(errors, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
