"""The prefix tree against a plain dictionary of prefixes. All turns are made up."""

import hashlib
import random
from collections import defaultdict

from immostar.llm import conversation_prefixes
from immostar.llm.conversation_prefixes import ends_digests, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth long, node string"


def plain_tree(conversations: dict[int, list]) -> tuple[list, dict]:
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    for k in members:
        if k:
            children[k[:-1]] += 1
    for k, own in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(own) - 1) * len(k[-1][1].split()) if k else 0
    nodes = [(m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k]) for k, m in members.items()]
    ends = {c: (members[tuple(own)][0], len(own)) for c, own in conversations.items()}
    return nodes, ends


def test_tree_equals_plain_prefixes(spark, monkeypatch):
    monkeypatch.setattr(conversation_prefixes, "IDS_PER_CHUNK", 7)
    rng, conversations = random.Random(6), {}
    for c in range(150):
        start = rng.choice([[], *conversations.values()])
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "one two", "Yes  no\n"])) for _ in range(rng.choice([0, 1, 2, 9]))]
        conversations[c] = start[: rng.randint(0, 30)] + own
    conversations[200] = [("user", f"turn {i}") for i in range(70)]
    conversations[201] = conversations[200][:64]
    conversations.update({c: [("user", "hello there"), ("assistant", "hello")] for c in range(300, 340)})  # copies
    rows = []
    for c, own in conversations.items():
        first = rng.choice([None, 0])
        rows += [(c, first if i == 0 else 3 * i, r or None, t or None, 1, "x") for i, (r, t) in enumerate(own)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree = prefix_tree(spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "x")], SCHEMA).repartition(6), ids)
    nodes, ends = plain_tree(conversations)
    order = lambda r: r[:2]
    assert sorted(map(tuple, tree.nodes.collect()), key=order) == sorted(nodes, key=order)
    assert {r.conv_id: (r.node_conv_id, r.depth) for r in tree.ends.collect()} == ends
    lists = defaultdict(list)
    for c, node in sorted(ends.items()):
        lists[node].append(str(c))
    assert {(r.conv_id, r.depth): r.ends_sha256 for r in ends_digests(tree.ends).collect()} == {k: hashlib.sha256(",".join(v).encode()).hexdigest() for k, v in lists.items()}


def test_odd_conversations(spark):
    nothing = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert nothing.nodes.collect() == [] and nothing.ends.collect() == []
    one = prefix_tree(spark.createDataFrame([(7, 1, "user", "a b", 0, ""), (7, 1, "user", "a b", 0, "")], SCHEMA))  # a repeated row is a repeated turn
    assert sorted(map(tuple, one.nodes.collect()), key=lambda r: r[1]) == [(7, 0, None, 1, 1, 1, 0), (7, 1, 7, 1, 1, 1, 0), (7, 2, 7, 1, 0, 1, 0)]
