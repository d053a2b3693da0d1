"""The prefix tree of conversations: which beginnings they share, and how many
tokens a trainer saves by computing each beginning once.

A node is a sequence of turns with which some conversation begins. Turns get
ids (digests of role and text), and each conversation lays its turn ids in ``BLOCK``
positional columns. One ROLLUP over these columns groups every prefix of every
conversation at once; the grouping id tells its depth. Longer conversations go
on in further blocks of columns, each keyed by the node at which the block
before ended. That node is known by a 128-bit digest of all turns before, so
all blocks are grouped in the same pass, however long a conversation is.

A node that one conversation alone passes has a single leaf below it and saves
nothing, so only shared nodes need sums over subtrees. They are added up by
doubling: after k steps a node holds the sums of all descendants less than 2**k
levels below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostar.operators.running import OrderedGroups
from immostar.sources.scratch import stored

BLOCK = 8
WORD = r"[^\x20\x09-\x0D]+"
IDS_PER_CHUNK = 500


class PrefixTree(NamedTuple):
    """``nodes``: one row for each node, named by its smallest member ``conv_id``
    and its ``depth``, with ``parent_conv_id`` (null at the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree) and
    ``saved_tokens`` (words of the last turn, times all members but one, summed
    over the subtree).

    ``ends``: one row for each conversation with ``node_conv_id`` and ``depth`` of
    the node at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def _mark(seed: int, place: Column, turn_id: Column) -> Column:
    return F.xxhash64(F.lit(seed), place.cast("long"), turn_id)


def _turn_rows(turns: DataFrame) -> DataFrame:
    """Each turn with its ``place`` in its conversation of ``n`` turns, and the
    digest ``one``, ``two`` of all turns up to it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    ids = turns.select("conv_id", "turn", F.unhex(F.substring(digest, 1, 32)).alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    groups = OrderedGroups(ids, ["conv_id"], ["turn", "id"], "turn-ids")
    rows = groups.running(place=("sum", F.lit(1)), n=("total", F.lit(1)))
    rows = groups.running(rows, one=("xor", _mark(1, F.col("place"), F.col("id"))), two=("xor", _mark(2, F.col("place"), F.col("id"))))
    return rows.select("conv_id", "place", "n", "id", "words", "one", "two")


def _nodes(rows: DataFrame) -> DataFrame:
    """All nodes but the root: ``conv_id``, ``depth``, ``n_convs``, ``n`` (turns of
    the longest member), their digest and that of their parent."""
    slot = (F.col("place") - 1) % BLOCK
    columns = [f"t{i}" for i in range(1, BLOCK + 1)]
    before = [F.max(F.when(slot == 0, F.col(c).bitwiseXOR(_mark(seed, F.col("place"), F.col("id"))))).alias(c) for seed, c in ((1, "one"), (2, "two"))]
    blocks = rows.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(*before, F.max("n").alias("n"), *[F.max(F.when(slot == i, F.col("id"))).alias(c) for i, c in enumerate(columns)])
    prefixes = rows.sparkSession.sql(
        f"""SELECT block, one, two, {", ".join(columns)}, {BLOCK} - bit_count(grouping_id()) AS level,
                   count(*) AS n_convs, min(conv_id) AS conv_id, max(n) AS n
            FROM {{blocks}} GROUP BY block, one, two, ROLLUP({", ".join(columns)})""",
        blocks=blocks,
    )
    # A conversation that ends inside the block has no turn at the deeper levels.
    last = F.get(F.array(*columns), (F.col("level") - 1).cast("int"))
    depth = F.col("block") * BLOCK + F.col("level")
    found = prefixes.where((F.col("level") > 0) & last.isNotNull())
    digests = []
    for seed, c in ((1, "one"), (2, "two")):
        marks = [F.when(F.col(t).isNotNull(), _mark(seed, F.col("block") * BLOCK + i + 1, F.col(t))).otherwise(F.lit(0)) for i, t in enumerate(columns)]
        whole = reduce(Column.bitwiseXOR, marks, F.col(c))
        digests += [whole.alias(c), whole.bitwiseXOR(_mark(seed, depth, last)).alias(f"up_{c}")]
    return found.select("conv_id", depth.cast("long").alias("depth"), "n_convs", "n", *digests)


def _subtree_sums(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """Add to each node's ``sums`` those of all its descendants. ``node`` is its
    key and ``up`` its parent's, null at the root."""
    state = stored(nodes, "subtree-sums")
    while not state.where(F.col("up").isNotNull()).isEmpty():
        given = state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("node")).agg(*[F.sum(c).alias(f"_{c}") for c in sums])
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        grown = state.join(given, "node", "left").join(above, "up", "left")
        state = stored(grown.select("node", F.col("next").alias("up"), *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums]), "subtree-sums")
    return state.drop("up")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns lie in order of ``turn``, null first, equal ones in an
    order that their role and text alone decide; repeated rows are repeated
    turns. A null role or text is empty. Turns without ``conv_id`` are left out.
    ``conversations`` (``conv_id``) may name further conversations, without turns:
    they end at the root. Other columns are ignored."""
    rows = stored(_turn_rows(turns.where(F.col("conv_id").isNotNull())), "turn-places")
    nodes = stored(_nodes(rows), "prefixes")
    ends = rows.where("place = n").select("conv_id", F.col("n").alias("depth"), "one", "two")
    if conversations is not None:
        named = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
        none = named.join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(none.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "one", "two")]))
    ends = stored(ends, "conversation-ends")

    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select("conv_id", zero.alias("depth"), "n_convs", zero.alias("one"), zero.alias("two"))
    shared = root.unionByName(nodes.where("n_convs > 1").select("conv_id", "depth", "n_convs", "one", "two"))
    shared = stored(shared, "shared-prefixes")
    parents = shared.select(F.col("conv_id").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("one").alias("up_one"), F.col("two").alias("up_two"))
    # The parent of a node is the node's own conversation's unless others pass it too.
    linked = nodes.join(parents, ["depth", "up_one", "up_two"], "left")
    linked = stored(linked.select("conv_id", "depth", "n_convs", "n", F.coalesce("parent", "conv_id").alias("parent_conv_id"), F.col("parent").isNotNull().alias("branch")), "linked-prefixes")

    key = lambda conversation, depth: F.struct(F.col(conversation).alias("conv_id"), depth.alias("depth"))
    depth = F.col("depth")
    children = linked.where("branch").groupBy(key("parent_conv_id", depth - 1).alias("node")).agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone"))
    words = rows.select(key("conv_id", F.col("place")).alias("node"), "words")
    ups = linked.where("n_convs > 1").select(key("conv_id", depth).alias("node"), key("parent_conv_id", depth - 1).alias("up"))
    own = shared.select(key("conv_id", depth).alias("node"), "n_convs").join(children, "node", "left").join(words, "node", "left").join(ups, "node", "left")
    own = own.select("node", "up", "n_convs", F.coalesce("n_children", zero).alias("n_children"), F.coalesce("alone", zero).alias("alone"), F.coalesce("words", zero).alias("words"))
    own = stored(own, "shared-prefixes-with-children")
    leaves = F.col("alone") + (F.col("n_children") == 0).cast("long")
    sums = _subtree_sums(own.select("node", "up", leaves.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    common = own.join(sums, "node").select("node.conv_id", "node.depth", F.col("up.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens")
    alone = linked.where("n_convs = 1").select("conv_id", "depth", "parent_conv_id", "n_convs", (depth < F.col("n")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"))

    found = shared.select(F.col("conv_id").alias("node_conv_id"), "depth", "one", "two")
    ends = ends.join(found, ["depth", "one", "two"], "left").select("conv_id", F.coalesce("node_conv_id", "conv_id").alias("node_conv_id"), "depth")
    return PrefixTree(common.unionByName(alone), ends)


def ends_digests(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in
    ascending order, joined by commas: two trees can be compared by it without their
    lists. Lists are joined in chunks and hashed as a stream, so none is held
    whole."""
    groups = OrderedGroups(ends, ["node_conv_id", "depth"], ["conv_id"], "ordered-ends")
    chunk = F.floor((F.col("place") - 1) / IDS_PER_CHUNK)
    chunks = groups.running(place=("sum", F.lit(1))).groupBy("node_conv_id", "depth", chunk.alias("chunk"))
    chunks = chunks.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for *following, ids in zip(*[batch.column(c).to_pylist() for c in ("node_conv_id", "depth", "ids")]):
                if following == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = following, hashlib.sha256(ids.encode())
            yield rows(out)
        if node:
            yield rows([(*node, state.hexdigest())])

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    rows = lambda out: pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)
    ordered = chunks.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "chunk")
    return ordered.select("node_conv_id", "depth", "ids").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")
