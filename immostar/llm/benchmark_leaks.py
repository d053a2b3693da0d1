"""Benchmark passages inside documents, found by winnowing.

Both sides keep, for each window of ten words, the smallest of its word
5-gram hashes. A window shared by a document and a benchmark item has the same
smallest hash in both, so a join of the kept hashes misses no shared window.
Each hit is then extended on the words themselves: the document's windows
around it are looked up among those of the benchmark, and each one found marks
the words it covers. Windows are looked up by their words, and items that share
a passage are listed once for it, so a phrase of many items and many documents
doesn't meet in pairs.

Items of fewer than ten words are a single window; their length is looked up
at every place of a document. A bitmap of fixed size over the benchmark's
hashes lets most documents leave nothing to join. A larger benchmark makes it
less selective, never wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.llm.tables import documents, unused
from immostar.llm.words import ALPHANUMERIC, Block, run_hashes, signed, window_minima, word_blocks
from immostar.sources.scratch import stored

WINDOW = 10
GRAM = 5
BITMAP_BITS = 24


def _fingerprints(block: Block, window: int, gram: int, short: list[int], whole: bool) -> tuple[np.ndarray, ...]:
    """For all windows of a block: row, first word, number of words and the
    hash kept. ``short``: lengths of short items to look up everywhere.
    ``whole``: rows are items; a short one is one window."""
    words, counts = block.hashes(), np.diff(block.bounds)
    row = np.repeat(np.arange(block.rows()), counts)
    found = [(np.empty(0, np.int64), 0, np.empty(0, np.uint64))]
    if len(words) >= window:
        grams = run_hashes(words, gram)
        at = np.flatnonzero(row[: len(words) - window + 1] == row[window - 1 :])
        found.append((at, window, grams[window_minima(grams, window - gram + 1)[at]]))
    for n in short:
        runs = run_hashes(words, n)
        inside = row[: len(runs)] == row[n - 1 : n - 1 + len(runs)]
        if whole:
            inside &= counts[row[: len(runs)]] == n
        at = np.flatnonzero(inside)
        found.append((at, n, runs[at]))
    first = np.concatenate([at for at, _, _ in found])
    length = np.concatenate([np.full(len(at), n) for at, n, _ in found])
    return row[first], first - block.bounds[row[first]], length, np.concatenate([kept for _, _, kept in found])


def _spelled(block: Block, row: np.ndarray, first: np.ndarray, length: np.ndarray) -> list[str]:
    """The words of windows, joined by spaces."""
    texts = {r: _words(block, r) for r in np.unique(row).tolist()}
    return [b" ".join(texts[r][lo : lo + n]).decode() for r, lo, n in zip(row.tolist(), first.tolist(), length.tolist())]


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """Which of the ``2 ** BITMAP_BITS`` low hash values occur: 2 MB at most,
    whatever the size of the benchmark."""
    slot = F.col("hash").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(hash & 63L as int))")
    held = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    for place, bits in hashes.groupBy(F.shiftright(slot, 6).cast("int").alias("place")).agg(F.bit_or(bit)).collect():
        held[place] = bits
    return held.view(np.uint64)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    covered by a window of the benchmark) and ``items`` (ids, as sorted
    strings, of the items whose windows occur).

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    folded. Null texts have no words; items without an id or words are left
    out; repeated items count once."""
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    items = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("item")).distinct()

    def item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("item"), ALPHANUMERIC, lower=True):
                row, first, n, kept = _fingerprints(block, window, gram, list(range(1, window)), whole=True)
                ids = batch.column("item_id").take(pa.array(row + block.first))
                yield pa.RecordBatch.from_arrays([ids, pa.array(_spelled(block, row, first, n), pa.string()), pa.array(n, pa.int64()), pa.array(signed(kept))], ["item_id", "words", "n", "hash"])

    owned = items.mapInArrow(item_windows, "item_id string, words string, n long, hash long").groupBy("words", "n", "hash")
    windows = stored(owned.agg(F.sort_array(F.collect_set("item_id")).alias("items")).withColumn("owners", F.md5(F.to_json("items"))), "benchmark-windows")
    lists = windows.groupBy("owners").agg(F.first("items").alias("items"))
    keys = windows.select("hash").distinct()
    short = sorted(r.n for r in windows.select("n").where(F.col("n") < window).distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(keys))

    def doc_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = bitmap.value
        for batch in batches:
            for block in word_blocks(batch.column("text"), ALPHANUMERIC, lower=True):
                row, _, _, kept = _fingerprints(block, window, gram, short, whole=False)
                low = kept & np.uint64((1 << BITMAP_BITS) - 1)
                known = (held[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63))) & np.uint64(1) == 1
                known[1:] &= (kept[1:] != kept[:-1]) | (row[1:] != row[:-1])
                if known.any():
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row[known] + block.first)), pa.array(signed(kept[known]))], ["doc_id", "hash"])

    hits = docs.mapInArrow(doc_hashes, f"doc_id {kind}, hash long").join(keys, "hash").groupBy("doc_id").agg(F.collect_set("hash").alias("hits"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), ALPHANUMERIC, lower=True):
                part = batch.slice(block.first, block.rows())
                around: list[list] = [[] for _ in range(block.rows())]
                rows = np.flatnonzero(part.column("hits").is_valid().to_numpy(zero_copy_only=False))
                hit = part.take(pa.array(rows))
                for own in word_blocks(hit.column("text"), ALPHANUMERIC, lower=True):
                    row, first, n, kept = _fingerprints(own, window, gram, short, whole=False)
                    near = np.isin(signed(kept), hit.column("hits").slice(own.first, own.rows()).flatten().to_numpy())
                    row, first, n = row[near], first[near], n[near]
                    for r, *place in zip(rows[row + own.first].tolist(), first.tolist(), n.tolist(), _spelled(own, row, first, n)):
                        around[r].append(dict(zip(("first", "n", "words"), place)))
                counts = pa.array(np.diff(block.bounds), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, pa.array(around, _AROUND)], ["doc_id", "n_words", "around"])

    joined = docs.join(hits.withColumnRenamed("doc_id", "hit_id"), F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
    extended = joined.select("doc_id", "text", "hits").mapInArrow(extend, f"doc_id {kind}, n_words long, around array<struct<first: long, n: long, words: string>>")
    rows = stored(extended.withColumn("row", F.monotonically_increasing_id()), "benchmark-hits")

    shared = rows.select("row", F.inline("around")).join(windows.select("words", "owners"), "words")
    found = stored(shared.groupBy("row").agg(_covered(F.sort_array(F.collect_list(F.struct("first", "n")))).alias("n_hit"), F.collect_set("owners").alias("owners")), "benchmark-passages")
    named = found.select("row", F.explode("owners").alias("owners")).join(lists, "owners").groupBy("row").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    none = F.array().cast("array<string>")
    out = rows.drop("around").join(found.drop("owners"), "row", "left").join(named, "row", "left")
    return out.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))


_AROUND = pa.list_(pa.struct({"first": pa.int64(), "n": pa.int64(), "words": pa.string()}))


def _covered(spans: Column) -> Column:
    """How many words the spans (``first``, ``n``), in order, cover together."""
    zero = F.lit(0).cast("long")

    def add(held: Column, span: Column) -> Column:
        end = span["first"] + span["n"]
        more = F.greatest(zero, end - F.greatest(held["upto"], span["first"]))
        return F.struct(F.greatest(held["upto"], end).alias("upto"), (held["words"] + more).alias("words"))

    return F.aggregate(spans, F.struct(zero.alias("upto"), zero.alias("words")), add, lambda held: held["words"])


def _words(block: Block, row: int) -> list[bytes]:
    lo, hi = block.bounds[row], block.bounds[row + 1]
    if lo == hi:
        return []
    base = int(block.starts[lo])
    text = block.data[base : block.ends[hi - 1]].tobytes().lower()
    return [text[s:e] for s, e in zip((block.starts[lo:hi] - base).tolist(), (block.ends[lo:hi] - base).tolist())]


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents held against the benchmark: how many of their words lie in
    shared passages of ten words, and a digest of the items concerned."""
    found = benchmark_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that share no window with the
    benchmark. A row without an id goes if any row without an id has a hit."""
    of = unused(docs, "hit_id")
    hit = benchmark_leaks(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias(of)).distinct()
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col(of)), "left_anti")
