"""Long passages that a document with a smaller id already holds.

The corpus is read as a De Bruijn graph whose edges are word k-mers. Each
window of ``window`` words is placed on one of its own k-mers, the one with
the smallest hash, so equal windows always lie on equal edges and only about
one k-mer in eighteen is an edge. The consecutive windows of a document on one
edge form a path.

1. Edges that occur in one document only are dropped: nothing on them repeats.
2. Where every occurrence of an edge has the same path, the path does not
   branch and is compacted: its windows are decided at once.
3. At a branch, equal paths are compacted the same way. Only the first
   document of each distinct path compares its single windows.
4. The coordinates of all repeated windows go back to their documents, where
   they cover words.

Keys are pairs of 64-bit hashes (edge and path, edge and window). Aggregates
combine before the shuffle. They are written before they are joined back,
because Spark splits a hot key only in a join of two plain shuffles. So a
passage in a third of all documents is no single task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.llm.tables import documents
from immostar.llm.words import Block, run_hashes, signed, span_hashes, window_minima, word_blocks
from immostar.sources.scratch import stored

WINDOW = 50
EDGE = 16


def _paths(block: Block, window: int, edge: int) -> tuple[np.ndarray, ...]:
    """Row, edge hash, path hash, first and last-plus-one word of each path."""
    words = block.hashes()
    n_windows = len(words) - window + 1
    if n_windows < 1:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    edges = run_hashes(words, edge)
    place = window_minima(edges, window - edge + 1)
    row = np.repeat(np.arange(block.rows()), np.diff(block.bounds))
    inside = row[:n_windows] == row[window - 1 :]
    new = np.ones(n_windows, bool)
    new[1:] = (place[1:] != place[:-1]) | (row[1:n_windows] != row[: n_windows - 1])
    first = np.flatnonzero(new & inside)
    group = np.cumsum(new)
    last = np.searchsorted(group, group[first], "right") - 1
    # Windows that reach into the next document are not windows.
    last = np.minimum(last, block.bounds[row[first] + 1] - window)
    begin = block.bounds[row[first]]
    return row[first], signed(edges[place[first]]), signed(span_hashes(words, first, last + window)), first - begin, last + window - begin


def repeated_spans(docs: DataFrame, window: int = WINDOW, edge: int = EDGE) -> DataFrame:
    """Spans of words (``doc_id``, ``start``, ``stop``) covered by windows of ``window`` words
    that also start in a document with a smaller id. Spans of one document may
    overlap. Rows without an id or a text have none; rows that share an id
    count as one document."""
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in word_blocks(batch.column("text")):
                row, *values = _paths(block, window, edge)
                if len(row):
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(row + block.first)), *map(pa.array, values)], ["doc_id", "edge", "path", "start", "stop"])

    paths = stored(docs.mapInArrow(trace, f"doc_id {kind}, edge long, path long, start long, stop long"), "paths")
    edges = paths.groupBy("edge").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("path") != F.max("path")).alias("branches"))
    edges = stored(edges.where(F.col("first") < F.col("last")).drop("last"), "shared-edges")
    shared = stored(paths.join(edges, "edge"), "shared-paths")
    compact = shared.where(~F.col("branches") & (F.col("doc_id") > F.col("first"))).select("doc_id", "start", "stop")

    forks = shared.where("branches").drop("first", "branches")
    origins = stored(forks.groupBy("edge", "path").agg(F.min("doc_id").alias("origin")), "path-origins")
    forks = stored(forks.join(origins, ["edge", "path"]), "branching-paths")
    copies = forks.where(F.col("doc_id") > F.col("origin")).select("doc_id", "start", "stop")

    open_paths = forks.where(F.col("doc_id") == F.col("origin")).groupBy("doc_id").agg(F.collect_list(F.struct("edge", "start", "stop")).alias("paths"))

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, paths = batch.column("doc_id"), batch.column("paths")
            for block in word_blocks(batch.column("text")):
                own = paths.slice(block.first, block.rows())
                parts = own.flatten()
                row = np.repeat(np.arange(block.rows()), own.value_lengths().to_numpy())
                at, stop = (parts.field(k).to_numpy() for k in ("start", "stop"))
                fits = stop <= np.diff(block.bounds)[row]  # else the path belongs to another row with this id
                row, at, count = row[fits], at[fits], (stop - at - window + 1)[fits]
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat(at, count) + inner
                where = start + np.repeat(block.bounds[row], count)
                if len(where):
                    edge_of = np.repeat(parts.field("edge").to_numpy()[fits], count)
                    hashes = signed(span_hashes(block.hashes(), where, where + window))
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.repeat(row, count) + block.first)), pa.array(edge_of), pa.array(hashes), pa.array(start)], ["doc_id", "edge", "window", "start"])

    windows = stored(docs.join(open_paths, "doc_id").mapInArrow(unfold, f"doc_id {kind}, edge long, window long, start long"), "windows")
    sources = windows.groupBy("edge", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(F.col("first") < F.col("last")).drop("last")
    sources = stored(sources, "window-sources")
    single = windows.join(sources, ["edge", "window"]).where(F.col("doc_id") > F.col("first")).select("doc_id", "start", (F.col("start") + window).alias("stop"))
    return compact.unionByName(copies).unionByName(single)


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the words of ``spans`` from ``docs``: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept`` (the other words, joined by single spaces).
    Every row of ``docs`` gives a row; a null text has no words."""
    held = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                n_words, n_removed, kept = np.diff(block.bounds), [], []
                spans, data = batch.column("spans").slice(block.first, block.rows()), block.data.tobytes()
                for i in range(block.rows()):
                    lo, hi = block.bounds[i], block.bounds[i + 1]
                    stay = np.ones(hi - lo, bool)
                    if spans[i].is_valid:
                        parts = spans[i].values
                        edges = np.zeros(hi - lo + 1, np.int64)
                        start, stop = (np.minimum(parts.field(k).to_numpy(), hi - lo) for k in ("start", "stop"))
                        np.add.at(edges, start, 1)
                        np.add.at(edges, stop, -1)
                        stay = np.cumsum(edges[:-1]) == 0
                    starts, ends = block.starts[lo:hi][stay].tolist(), block.ends[lo:hi][stay].tolist()
                    kept.append(b" ".join([data[s:e] for s, e in zip(starts, ends)]))
                    n_removed.append(int(hi - lo - len(starts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.rows()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return docs.select("doc_id", "text").join(held, "doc_id", "left").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 50 or more words that an earlier document
    holds; report the words removed and a digest of those kept."""
    docs = documents(spark, data_dir)
    return without_spans(docs, repeated_spans(docs)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
