"""Documents linked by the Jaccard similarity of their word shingles.

A size-aware join of shingle sets finds the candidates, the sets themselves
decide:

* Equal sets are one set from the start, so copies cost one row each.
* Small sets list all subsets of ``SUBSET`` shingles of the prefix that any
  partner must share with them. Two linked sets have such a subset in common.
* For large sets that list would be long. They are entered instead in
  ``LISTS`` inverted lists, each under a group of ``GROUP`` sampled shingles
  (the smallest by as many hash functions). Two sets at exactly 0.75 miss each
  other in all lists with a chance below 1 in 10 million, at 0.85 below 1 in
  10**15.
* The boundary is the largest size at which the subsets cost no more rows than
  the lists.

A list is scanned in two steps, so a group of near copies costs its size and
not its square. First each member is compared with the list's first, unless
their sketches (four bits of each of a set's 480 sampled shingles) rule it out. Then the
lists whose members are still in different components are compared as blocks:
one matrix product gives the overlaps of all members. A family of copies that
are not quite similar enough is thus ruled out without a row for each pair,
and only as many links come out as it takes to join what is linked.

Blocks hold the ``MARKS`` smallest shingle hashes of a set, which for nearly all
documents is the whole set. Of larger sets these hashes share a part that follows
from sizes and similarity, and at 0.75 fall short of it by more than ``SLACK`` in
less than 1 case of 100,000; those that don't are compared as texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.llm.tables import documents, unused
from immostar.llm.words import mixed, signed, span_hashes, word_blocks
from immostar.operators.graph import link_components
from immostar.sources.scratch import stored

SHINGLE = 5
PERCENT = 75
SUBSET = 3
LISTS = 80
GROUP = 6
LEAST_EQUAL = 324
MARKS = 1024
SLACK = 68
BLOCK = 2000
ROW = -(-LISTS * GROUP // 64)

_FACTORS = (mixed(np.arange(1, LISTS * GROUP + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _prefix(n: int) -> int:
    """A set of ``n`` shares at least ``ceil(0.75 n)`` shingles with a partner,
    so the ``SUBSET`` smallest shared ones are among its first so many."""
    return min(n, n - -(-PERCENT * n // 100) + SUBSET)


def _boundary() -> int:
    n = SUBSET
    while comb(_prefix(n + 1), SUBSET) <= LISTS:
        n += 1
    return n


SMALL = _boundary()


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes in ascending order."""
    for block in word_blocks(column, lower=True):
        words, at = block.hashes(), block.bounds
        for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
            n = min(SHINGLE, hi - lo)
            own = words[lo:hi]
            begin = np.arange(hi - lo - n + 1) if n else np.empty(0, np.int64)
            yield np.unique(span_hashes(own, begin, begin + n)) if n else np.empty(0, np.uint64)


def _samples(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest shingle of each set by each hash function."""
    filled = [i for i, s in enumerate(sets) if len(s)]
    out = np.zeros((len(sets), len(_FACTORS)), np.uint32)
    if filled:
        starts = np.cumsum([0, *(len(sets[i]) for i in filled[:-1])])
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        for k, factor in enumerate(_FACTORS):
            out[filled, k] = np.minimum.reduceat(values * factor, starts)
    return out


def _keys(sets: list[np.ndarray], samples: np.ndarray) -> list[np.ndarray]:
    """The keys under which each set is listed."""
    keys = np.tile(np.arange(1, LISTS + 1, dtype=np.uint64), (len(sets), 1))
    for k in range(GROUP):
        keys = mixed(keys ^ samples[:, k::GROUP])
    out = []
    for s, own in zip(sets, keys):
        parts = [own] if len(s) > SMALL else [own[:0]]
        if SUBSET <= len(s) <= SMALL * 100 // PERCENT:  # the partners of small sets list subsets too
            chosen = np.array(list(combinations(s[: _prefix(len(s))].tolist(), SUBSET)), np.uint64)
            parts.append(mixed(mixed(mixed(chosen[:, 0]) ^ chosen[:, 1]) ^ chosen[:, 2]))
        out.append(np.concatenate(parts))
    return out


def _sketches(samples: np.ndarray) -> pa.Array:
    """Four bits of each sample, as four rows of ``ROW`` longs: the first bit
    of every sample, then the second bits, and so on."""
    bits = (mixed(samples) & np.uint64(15)).astype(np.uint8)
    rows = np.zeros((len(samples), 4, ROW * 8), np.uint8)
    for k in range(4):
        rows[:, k, : LISTS * GROUP // 8] = np.packbits(bits >> k & 1, axis=1)
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel().view(np.int64)), 4 * ROW).cast(pa.list_(pa.int64()))


def _profiles(docs: DataFrame) -> DataFrame:
    """``doc_id``, set size ``n``, a 128-bit digest of the set, its sketch
    and its keys."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, at, held = batch.column("doc_id"), [], 0, 0
            for i, own in enumerate(shingle_sets(batch.column("text"))):
                sets.append(own)
                held += len(own)
                if held > 200_000 or i + 1 == len(ids):
                    samples = _samples(sets)
                    keys = _keys(sets, samples)
                    counts = np.cumsum([0, *map(len, keys)])
                    digests = [[int(x.sum()) for x in (own, mixed(own ^ np.uint64(SHINGLE)))] for own in sets]
                    one, two = signed(np.array(digests, np.uint64).reshape(-1, 2).T.copy())
                    listed = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(signed(np.concatenate(keys))))
                    yield pa.RecordBatch.from_arrays([ids.slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(one), pa.array(two), _sketches(samples), listed], ["doc_id", "n", "one", "two", "sketch", "keys"])
                    at, sets, held = at + len(sets), [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(profile, f"doc_id {kind}, n long, one long, two long, sketch array<long>, keys array<long>")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, two in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                both = len(np.intersect1d(one, two, assume_unique=True))
                similar.append(100 * both >= PERCENT * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    joined = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    joined = joined.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def _close(n: str, m: str, sketch: str, other: str) -> Column:
    """Whether sizes and sketches of two sets allow a link. Sketches say nothing
    certain, so pairs with a small set go by size alone."""
    sizes = F.lit(100) * F.least(n, m) >= F.lit(PERCENT) * F.greatest(n, m)
    differ = lambda k: f"(get({sketch}, {k}) ^ get({other}, {k}))"
    unequal = " + ".join(f"bit_count({' | '.join(differ(k + row * ROW) for row in range(4))})" for k in range(ROW))
    return sizes & ((F.least(n, m) <= SMALL) | (F.expr(unequal) <= LISTS * GROUP - LEAST_EQUAL))


def _marks(texts: DataFrame) -> DataFrame:
    """The ``size`` of each text's shingle set and its smallest hashes."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, sizes, marks = 0, [], []
            for i, own in enumerate(shingle_sets(batch.column("text"))):
                sizes.append(len(own))
                marks.append(own[:MARKS].tobytes())
                if len(marks) == 1000 or i + 1 == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(marks)), pa.array(sizes), pa.array(marks, pa.binary())], ["id", "size", "marks"])
                    at, sizes, marks = at + len(marks), [], []

    return texts.select("id", "text").mapInArrow(mark, f"id {texts.schema['id'].dataType.simpleString()}, size long, marks binary")


def block_links(components: np.ndarray, sizes: np.ndarray, marks: list[np.ndarray]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of members of different components: links that join all that are
    linked, and pairs of large sets that may be."""
    values, inverse, counts = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(marks)), [len(m) for m in marks])
    shared = np.flatnonzero(counts > 1)
    column = np.full(len(values), -1)
    column[shared] = np.arange(len(shared))
    place = column[inverse]
    both = np.zeros((len(marks), len(marks)), np.float32)
    for lo in range(0, len(shared), 4096):
        own = (place >= lo) & (place < lo + 4096)
        part = np.zeros((len(marks), min(4096, len(shared) - lo)), np.float32)
        part[owner[own], place[own] - lo] = 1
        both += part @ part.T
    apart, small = components[:, None] != components, sizes <= MARKS
    whole = small[:, None] & small
    linked = apart & whole & (100 * both >= PERCENT * (sizes[:, None] + sizes - both))
    fitting = 100 * np.minimum(sizes[:, None], sizes) >= PERCENT * np.maximum(sizes[:, None], sizes)
    # At the least similarity two sets share PERCENT / (100 + PERCENT) of both sizes.
    expected = MARKS * PERCENT / (100 + PERCENT) * (sizes[:, None] + sizes) / np.maximum(sizes[:, None], sizes)
    maybe = np.argwhere(np.triu(apart & ~whole & fitting & (both >= expected - SLACK)))
    links, free = [], np.ones(len(marks), bool)
    for root in np.flatnonzero(linked.any(axis=1)).tolist():
        reached, free[root] = [root] if free[root] else [], False
        while reached:
            one = reached.pop()
            new = np.flatnonzero(linked[one] & free).tolist()
            free[new] = False
            links += [(one, two) for two in new]
            reached += new
    return links, list(map(tuple, maybe.tolist()))


def _linked_in_lists(rows: DataFrame) -> DataFrame:
    """Compare the members of each list (``key``; ``id``, ``component``, ``size``,
    ``marks``). Long lists are dealt into blocks, and every two blocks compared.
    Returns pairs ``a``, ``b``, ``sure`` where the sets were compared whole."""
    lengths = rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = rows.join(lengths, "key").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.least(i, F.col("own")) * F.col("blocks") + F.greatest(i, F.col("own")))
    dealt = dealt.select("key", F.explode(others).alias("pair"), "id", "component", "size", "marks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            ids, components, sizes, marks = zip(*held)
            names = {c: i for i, c in enumerate(dict.fromkeys(components))}
            links, maybe = block_links(np.array([names[c] for c in components]), np.array(sizes), [np.frombuffer(m, np.uint64) for m in marks])
            a, b = ([ids[pair[side]] for pair in links + maybe] for side in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind), pa.array([True] * len(links) + [False] * len(maybe), pa.bool_())], ["a", "b", "sure"])

        held, block, kind = [], None, None
        for batch in batches:
            kind = batch.schema.field("id").type
            for key, pair, *row in zip(*[batch.column(c).to_pylist() for c in ("key", "pair", "id", "component", "size", "marks")]):
                if (key, pair) != block and held:
                    yield found()
                    held = []
                block = key, pair
                held.append(row)
        if held:
            yield found()

    kind = rows.schema["id"].dataType.simpleString()
    return dealt.repartition("key", "pair").sortWithinPartitions("key", "pair").mapInArrow(compare, f"a {kind}, b {kind}, sure boolean")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that it reaches by
    links of similarity 0.75 or more.

    Texts without words are linked with nothing. Rows without an id have no
    component. Rows that share an id are one node."""
    docs = docs.select("doc_id", "text")
    profiles = stored(_profiles(docs), "profiles")
    listed = profiles.where(F.col("doc_id").isNotNull() & (F.col("n") > 0))
    sets = listed.groupBy("one", "two").agg(F.min("doc_id").alias("id"), F.any_value("n").alias("n"), F.any_value("sketch").alias("sketch"), F.any_value("keys").alias("keys"))
    sets = stored(sets, "distinct-sets")
    rows = sets.select("id", F.explode("keys").alias("key"))

    firsts = rows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(F.col("first") < F.col("last")).drop("last")
    shared = stored(rows.join(stored(firsts, "first-of-lists"), "key"), "shared-lists")
    listed_ids = shared.select(F.col("id").alias("doc_id")).distinct()
    texts = stored(docs.join(listed_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    marks = stored(sets.select("id", "n", "sketch").join(listed_ids, F.col("id") == F.col("doc_id"), "left_semi"), "sketches")
    marks_of = lambda side: marks.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
    allowed = _close("n_a", "n_b", "sketch_a", "sketch_b")

    pairs = shared.where(F.col("id") != F.col("first")).select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    pairs = pairs.join(marks_of("b"), "b").join(marks_of("a"), "a").where(allowed).select("a", "b")
    links = stored(_linked(pairs, texts), "links-to-first")

    groups = stored(link_components(links, "a", "b"), "groups")
    labelled = shared.join(groups.withColumnRenamed("node", "id"), "id", "left").select("key", "id", "first", F.coalesce("component", "id").alias("component"))
    labelled = stored(labelled, "labelled-lists")
    # Lists with the same members say the same.
    members = [F.bit_xor(F.xxhash64(F.lit(i), "id")).alias(f"members{i}") for i in (1, 2)]
    open_lists = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), *members).where("low < high")
    open_lists = open_lists.groupBy("members1", "members2").agg(F.min("key").alias("key")).select("key")
    rest = stored(labelled.join(open_lists, "key").select("key", "id", "component"), "open-lists")
    open_texts = texts.withColumnRenamed("doc_id", "id").join(rest.select("id").distinct(), "id", "left_semi")
    across = stored(_linked_in_lists(rest.join(stored(_marks(open_texts), "open-sets"), "id")), "links-across")
    joined = across.where("sure").select("a", "b").unionByName(_linked(across.where("NOT sure").select("a", "b").distinct(), texts))

    # Each document is linked with the first of its set's group; only links across groups are left to follow.
    roots = sets.join(groups.withColumnRenamed("node", "id"), "id", "left").select("one", "two", F.coalesce("component", "id").alias("a"))
    same = listed.select(F.col("doc_id").alias("b"), "one", "two").join(roots, ["one", "two"]).select("a", "b")
    found = link_components(same.unionByName(joined), "a", "b")
    return profiles.select("doc_id", "n").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on five-word shingles."""
    return near_duplicates(documents(spark, data_dir))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without near duplicates: one document of
    each group stays, once, that with the smallest id. Different texts that share an
    id are different documents, and each of them stays if its group has no other.
    Rows without an id are compared with nothing and stay."""
    node, shared, least = (unused(docs, n) for n in ("node", "shared_id", "least_text"))
    text = F.xxhash64("text")
    texts = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(text).alias(least), F.max(text).alias("most"))
    texts = texts.where(F.col(least) < F.col("most")).select(F.col("doc_id").alias(shared), least)
    named = docs.join(texts, F.col("doc_id") == F.col(shared), "left")
    # The further texts of an id are named by numbers above all ids.
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    named = named.withColumn(node, F.when(F.col(least) != text, own).otherwise(F.col("doc_id").cast("long")))
    later = near_duplicates(named.select(F.col(node).alias("doc_id"), "text")).where(F.col("component_id") < F.col("doc_id"))
    kept = named.join(later.select(F.col("doc_id").alias(node)).distinct(), node, "left_anti")
    kept = kept.where(F.col(node).isNotNull()).dropDuplicates([node]).unionByName(kept.where(F.col(node).isNull()))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
