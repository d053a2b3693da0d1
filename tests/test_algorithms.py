"""Operators with no SQL twin, checked against brute-force Python versions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from immostar.operators.graph import connected_components
from immostar.operators.sequences import change_summary
from immostar.plans.quality import approx_distinct_ids_by_day_of


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for item, key in pairs:
        by_key.setdefault(key, []).append(item)
        find(item)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for item in parent:
        comps.setdefault(find(item), []).append(item)
    return {i: (min(c), len(c)) for c in comps.values() for i in c}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    pairs = [(f"i{rnd.randint(0, 300):03d}", f"k{rnd.randint(0, 250)}") for _ in range(400)]
    pairs += [(f"c{i:03d}", f"chain{i}") for i in range(30)] + [(f"c{i + 1:03d}", f"chain{i}") for i in range(30)]
    df = spark.createDataFrame(pairs, "item string, key string")
    ours = {r.item: (r.component, r.size) for r in connected_components(df, "item", "key").collect()}
    expected = {i: v for i, v in brute_components(pairs).items() if v[1] > 1}
    assert ours == expected


def test_change_summary_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for k in ["hot"] * 300 + [f"k{i}" for i in range(40)]:
        f = rnd.randint(0, 20)
        rows.append((k, dt.datetime(2024, 1 + f % 12, 1 + f % 27), f"f{f:02d}", rnd.randint(1, 500), float(rnd.choice([1, 2, 2, 3]))))
    rows = list({(r[0], r[2], r[3]): r for r in rows}.values())
    df = spark.createDataFrame(rows, "k string, t timestamp, f string, l long, v double")
    got = {
        r.k: (r.n, r.first_value, r.last_value, r.n_changes)
        for r in change_summary(df, "k", ["t", "f", "l"], "v", [F.struct("t", "f"), F.trunc(F.to_date("t"), "month")]).collect()
    }
    expected = {}
    for k in {r[0] for r in rows}:
        seq = [r[4] for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3]))]
        expected[k] = (len(seq), seq[0], seq[-1], sum(1 for a, b in zip(seq, seq[1:]) if a != b))
    assert got == expected


def test_approx_distinct_is_close_and_exact_when_small(spark):
    rows = spark.range(0, 60000).select(
        F.when(F.col("id") < 50000, F.timestamp_seconds(F.lit(1_700_000_000))).otherwise(F.timestamp_seconds(F.lit(1_700_100_000))).alias("recu_le"),
        F.when(F.col("id") < 50000, (F.col("id") % 20000).cast("string")).otherwise((F.col("id") % 77).cast("string")).alias("annonce_id"),
    )
    out = {r.jour: r for r in approx_distinct_ids_by_day_of(rows).collect()}
    big, small = sorted(out)
    assert out[big].n_lignes == 50000 and abs(out[big].n_ids_approx - 20000) <= 0.05 * 20000
    assert out[small].n_lignes == 10000 and out[small].n_ids_approx == 77
