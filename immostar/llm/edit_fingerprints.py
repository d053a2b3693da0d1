"""Fingerprints whose likeness follows the edit distance of the texts.

A text is walked by a shared random rule: at each step the walk notes what it
stands on and stays or moves on by one character, as a random table decides
from the step and the character. After an insertion or deletion two walks
fall into step again soon, so texts at a small edit distance give walks that
differ in few places.

One walk goes through the whole text, however long. For every kind of character
and every step at which the walk can reach it, a table holds the step at which
the walk leaves it, so a character costs one lookup. The random table repeats
after ``PERIOD`` steps; the walk itself goes on. Many texts are walked at once,
the ends of the few longest ones one by one.

A fingerprint samples the walk: all of its first 32 steps, then 32 steps of
each stretch twice as long as the one before, one hexadecimal digit for each.
Stretches are weighed by their length, so likeness speaks for the whole text.
The longest texts have a few hundred digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.llm.tables import documents
from immostar.llm.words import mixed, signed
from immostar.operators.graph import link_components
from immostar.sources.scratch import stored

PERIOD = 1 << 12
KINDS = 64  # of characters
FEW = 16  # texts that are walked faster one by one
DIGITS = 32
CONTEXT = 4  # characters that a noted digit depends on
BATCH_CHARS = 2 << 20
SIMILAR = 0.75
BANDS = 24
SAMPLED = 7  # digits of a band
BLOCK = 512  # fingerprints of a list that are compared at once

_KIND = (mixed(np.arange(0x110000, dtype=np.uint64)) & np.uint64(KINDS - 1)).astype(np.uint8)


def _leaving_steps() -> np.ndarray:
    """For each kind of character and each step at which the walk reaches it,
    the step at which the walk stands on the next one, modulo ``PERIOD``."""
    moves = (mixed(np.arange(PERIOD * KINDS, dtype=np.uint64)) & np.uint64(1)).astype(bool).reshape(PERIOD, KINDS)
    on = [np.flatnonzero(moves[:, kind]) for kind in range(KINDS)]
    return np.stack([(x[np.searchsorted(x, np.arange(PERIOD)) % len(x)] + 1) % PERIOD for x in on])


_LEAVES = _leaving_steps()
_LEAVES_LISTED = _LEAVES.tolist()


def _sampled_steps(stretch: int) -> np.ndarray:
    """The sampled steps of a stretch: 0-31, then 32-63, 64-127 and so on."""
    low = DIGITS << (stretch - 1) if stretch else 0
    width = max(low, DIGITS)
    part = width // DIGITS
    return low + np.arange(DIGITS) * part + (mixed(np.arange(DIGITS, dtype=np.uint64) + np.uint64(1000 * stretch + 7)) % np.uint64(part)).astype(np.int64)


_SAMPLES = np.concatenate([_sampled_steps(k) for k in range(40)])
_WEIGHTS = 2.0 ** np.maximum(np.arange(len(_SAMPLES)) // DIGITS - 1, 0)
_WHOLE = np.cumsum([0.0, *_WEIGHTS])
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _steps_taken(points: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each character of ``points`` the steps that the walk of its text
    spends on it. The texts start at ``begin``."""
    kinds = _KIND[points]
    reached = np.zeros(len(points) + 1, np.int64)  # each text starts at step 0
    longest = np.argsort(-sizes, kind="stable")
    begin, sizes = begin[longest], sizes[longest]
    together = int(sizes[FEW]) if len(sizes) > FEW else 0
    going = len(sizes) - np.cumsum(np.bincount(np.minimum(sizes, together), minlength=together + 1))
    leaves, step = _LEAVES.ravel(), np.zeros(len(sizes), np.int64)
    rows = kinds.astype(np.int64) * PERIOD
    here = begin.copy()
    for n in going[:together].tolist():
        here, step = here[:n], step[:n]
        step = leaves[rows[here] + step]
        here = here + 1
        reached[here] = step
    for lo, size in zip(begin[:FEW].tolist(), sizes[:FEW].tolist()):
        if size > together:
            now = int(reached[lo + together]) if together else 0
            rest = [now := _LEAVES_LISTED[kind][now] for kind in kinds[lo + together : lo + size].tobytes()]
            reached[lo + together + 1 : lo + size + 1] = np.array(rest, np.int32)
    return (reached[1:] - reached[:-1]) & (PERIOD - 1)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text; that of an empty one is empty."""
    gap = "\0" * CONTEXT  # digits must not depend on the text behind
    points = np.frombuffer("".join(x for t in texts for x in (t, gap)).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(sizes + CONTEXT) - sizes - CONTEXT
    left = np.cumsum(_steps_taken(points, begin, sizes))
    out = []
    for lo, size in zip(begin.tolist(), sizes.tolist()):
        if not size:
            out.append("")
            continue
        before = left[lo - 1] if lo else 0
        steps = _SAMPLES[: np.searchsorted(_SAMPLES, left[lo + size - 1] - before)]
        at = lo + np.searchsorted(left[lo : lo + size], steps + before, "right")
        noted = points[at].astype(np.uint64)
        for k in range(1, CONTEXT):
            noted = noted * np.uint64(0x100000001B3) + points[at + k]
        out.append(_HEX[mixed(noted) & np.uint64(15)].tobytes().decode())
    return out


def _likeness_to_each(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Of a fingerprint with ``size`` digits to each row of ``others``. Rows
    are filled up with dots."""
    equal = (others[:, :size] == one[:size]) @ _WEIGHTS[:size]
    return np.maximum(0.0, equal / _WHOLE[np.maximum(size, sizes)] * 16 - 1) / 15


def _digits(prints: list[str]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in prints], np.int64)
    width = int(sizes.max())
    return np.frombuffer("".join(p.ljust(width, ".") for p in prints).encode(), np.uint8).reshape(len(prints), width), sizes


def likeness(one: str, two: str) -> float:
    """From 0 (nothing in common but chance) to 1 (equal)."""
    if one == two:
        return 1.0
    rows, sizes = _digits([one, two])
    return float(_likeness_to_each(rows[0], sizes[0], rows[1:], sizes[1:])[0])


def _with_neighbours(docs: DataFrame) -> DataFrame:
    """Deal documents by ranges of ids, in order. The first document of each
    range is also lent to the range before it, that of the first range to the
    last one. Adds ``range`` and ``lent``.

    Ranges are as many as shuffle partitions; each starts at an id that occurs."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / n for k in range(n)], 20 * n), F.min("doc_id")).first()
    starts = np.unique(np.array([*(cuts[0] or []), *([] if cuts[1] is None else [cuts[1]])], np.int64))

    @F.pandas_udf("array<long>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, ids.to_numpy(), "right") - 1
        return pd.Series([[2 * r, 2 * ((r - 1) % len(starts)) + 1] if starts[r] == i else [2 * r] for r, i in zip(own.tolist(), ids.tolist())])

    dealt = docs.withColumn("place", F.explode(places("doc_id")))
    return dealt.withColumn("range", F.shiftright("place", 1)).repartitionByRange("range").sortWithinPartitions("place", "doc_id", "nameless", "text")


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (integer ``doc_id``, ``text``): ``n_chars``,
    the ``fingerprint`` of the text and ``edited_fingerprint`` of an edited
    one, whose second half of characters is replaced by as many, or all, of
    the next document in ascending order of ids (the first follows the last).
    ``edited_sha256`` is the edited text's digest; ``near_edited`` and
    ``near_next`` are the likeness of the fingerprint to the edited text's and
    to the next document's.

    Null texts are empty; two empty texts are alike (1). Rows without an id
    come first; rows with equal ids follow each other in order of their text.
    Each text is moved once."""
    lowest = F.lit(-(1 << 63))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc_id"), F.col("doc_id").isNull().alias("nameless"), F.coalesce("text", F.lit("")).alias("text"))

    def compare(rows: list[dict]) -> pa.RecordBatch:
        own = [(a, b) for a, b in zip(rows, rows[1:]) if not a["place"] & 1]
        edited = [a["text"][: len(a["text"]) - len(a["text"]) // 2] + b["text"][: len(a["text"]) // 2] for a, b in own]
        prints = fingerprints([*(r["text"] for r in rows), *edited])
        by_row = {id(r): p for r, p in zip(rows, prints)}
        changed = prints[len(rows) :]
        columns = {
            "doc_id": pa.array([None if a["nameless"] else a["doc_id"] for a, _ in own], pa.int64()),
            "n_chars": pa.array([len(a["text"]) for a, _ in own], pa.int64()),
            "edited_sha256": pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([by_row[id(a)] for a, _ in own], pa.string()),
            "edited_fingerprint": pa.array(changed, pa.string()),
            "near_edited": pa.array([likeness(by_row[id(a)], p) for (a, _), p in zip(own, changed)], pa.float64()),
            "near_next": pa.array([likeness(by_row[id(a)], by_row[id(b)]) for a, b in own], pa.float64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of a range, its own rows come first, then the lent one.
        held: list[dict] = []
        size = 0
        for batch in batches:
            for lo in range(0, batch.num_rows, 100):
                for row in batch.slice(lo, 100).to_pylist():
                    if held and held[-1]["place"] & 1 and row["place"] & 1:
                        continue  # more rows with the id of the lent one
                    held.append(row)
                    size += len(row["text"])
                    if size > BATCH_CHARS and len(held) > 1:
                        yield compare(held)
                        held, size = [row], len(row["text"])
        if len(held) > 1:
            yield compare(held)

    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_neighbours(docs).select("place", "doc_id", "nameless", "text").mapInArrow(walk, kinds)


def _sampled_digits() -> np.ndarray:
    """For each length of a fingerprint the places of the digits in its bands.
    A place is drawn as often as its weight asks, and two lengths draw the same
    one unless it lies beyond the shorter."""
    n = len(_SAMPLES)
    chance = ((mixed(np.arange(1, n * BANDS * SAMPLED + 1, dtype=np.uint64)) >> np.uint64(11)) + 0.5) / 2.0**53
    turn = -np.log(chance).reshape(n, -1) / _WEIGHTS[:, None]
    first = turn == np.minimum.accumulate(turn)
    return np.maximum.accumulate(np.where(first, np.arange(n)[:, None], 0))


_BAND_DIGITS = _sampled_digits()


def _bands(prints: DataFrame) -> DataFrame:
    """``id`` and each ``key`` under which its fingerprint is listed: ``BANDS``
    groups of ``SAMPLED`` digits, drawn by weight. Two fingerprints agree in a
    drawn digit as often as their likeness says, whatever their lengths."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes = _digits(batch.column("fingerprint").to_pylist())
            at = _BAND_DIGITS[sizes - 1]
            drawn = (at * 256 + np.take_along_axis(rows, at, 1)).astype(np.uint64)
            key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), 1))
            for k in range(SAMPLED):
                key = mixed(key ^ drawn[:, k::SAMPLED])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("id").to_numpy(), BANDS)), pa.array(signed(key.ravel()))], ["id", "key"])

    return prints.select("id", "fingerprint").mapInArrow(keys, "id long, key long")


def _links(ids: list[int], prints: list[str], components: list[int], least: float) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints which reach each other by likeness.
    Those of one component are joined already."""
    rows, sizes = _digits(prints)
    component = np.array(components)
    waiting = np.arange(len(ids))
    reached: list[int] = []
    while len(waiting):
        if not reached:
            reached, waiting = [int(waiting[0])], waiting[1:]
        one = reached.pop()
        alike = _likeness_to_each(rows[one], sizes[one], rows[waiting], sizes[waiting]) >= least
        yield from ((ids[one], ids[two]) for two in waiting[alike].tolist())
        alike |= component[waiting] == component[one]
        reached += waiting[alike].tolist()
        waiting = waiting[~alike]


def _linked(members: DataFrame, prints: DataFrame, least: float) -> DataFrame:
    """Links (``a``, ``b``) among the ``members`` (``key``, ``part``, ``id``,
    ``component``) of each part of a list."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple[int, int]] = []
        for _, part in groupby(rows, key=lambda row: row[:2]):
            _, _, ids, components, own = zip(*part)
            found += _links(ids, own, components, least)
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    rows = members.join(prints, "id").select("key", "part", "id", "component", "fingerprint")
    return rows.repartition("key", "part").sortWithinPartitions("key", "part", "id").mapInArrow(compare, "a long, b long")


def similar_documents(prints: DataFrame, least: float = SIMILAR) -> DataFrame:
    """From ``doc_id`` and ``fingerprint``, the documents that reach a smaller
    id by links of likeness ``least`` or more: ``doc_id`` and ``similar_to``,
    the smallest such id.

    Equal fingerprints are one from the start. Those with an equal band are in
    one list; at a likeness of 0.75, 98 of 100 pairs have one. A list is compared in parts of about ``BLOCK``, each together with
    the list's first, so a large group of near copies costs its size and not
    its square. Only in long lists that are still in several components, the
    parts are compared with each other too."""
    named = prints.where(F.col("doc_id").isNotNull() & (F.length("fingerprint") > 0)).select("doc_id", "fingerprint")
    distinct = stored(named.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    bands = _bands(distinct)
    lists = bands.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.ceil(F.count("id") / BLOCK).cast("int").alias("parts")).where("first < last").drop("last")
    shared = stored(bands.join(lists, "key").withColumn("own", F.expr("cast(pmod(xxhash64(id), parts) as int)")), "similar-lists")

    parts = F.expr("explode(if(id = first, sequence(0, parts - 1), array(own)))")
    links = stored(_linked(shared.select("key", parts.alias("part"), "id", F.col("id").alias("component")), distinct, least), "similar-links")
    groups = stored(link_components(links, "a", "b"), "similar-groups")

    long = shared.where("parts > 1").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    still_open = long.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    both = F.expr("explode(transform(array_remove(sequence(0, parts - 1), own), other -> least(own, other) * cast(parts as long) + greatest(own, other)))")
    across = _linked(long.join(still_open, "key").select("key", both.alias("part"), "id", "component"), distinct, least)

    joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(across)
    found = link_components(joined, "a", "b").withColumnRenamed("node", "id")
    roots = distinct.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("similar_to"))
    return named.join(roots, "fingerprint").where(F.col("similar_to") < F.col("doc_id")).groupBy("doc_id").agg(F.min("similar_to").alias("similar_to"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text, and name the first
    document of the group of similar ones that it belongs to, if another."""
    prints = stored(edit_fingerprints(documents(spark, data_dir)), "fingerprints")
    return prints.join(similar_documents(prints), "doc_id", "left")
