"""Blocks of shingle sets against comparing each pair."""

import numpy as np

from immostar.llm.near_duplicates import MARKS, block_links


def groups_of(n: int, pairs) -> list[int]:
    group = list(range(n))
    for a, b in pairs:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def family(rng, base, n, share):
    """Copies of a set, each with a share of its members drawn anew."""
    out = []
    for _ in range(n):
        own = base[rng.random(len(base)) >= share * rng.random()]
        out.append(np.unique(np.concatenate([own, rng.integers(1, 1 << 63, len(base) - len(own), np.uint64)])))
    return out


def test_links_join_all_similar_sets():
    rng = np.random.default_rng(2)
    for size in (40, 900, 3000):
        sets = family(rng, rng.integers(1, 1 << 63, size, np.uint64), 60, 0.3) + [np.array([5], np.uint64)]
        components = np.array([0, 0, *range(2, len(sets))])
        links, maybe = block_links(components, np.array([len(s) for s in sets]), [s[:MARKS] for s in sets])
        similar = set()
        for i, one in enumerate(sets):
            for j in range(i):
                both = len(np.intersect1d(one, sets[j]))
                if components[i] != components[j] and 100 * both >= 75 * (len(one) + len(sets[j]) - both):
                    similar.add((j, i))
        assert len(similar) > 100
        if size > MARKS:
            assert links == [] and similar <= set(maybe) and len(maybe) < 61 * 30
        else:
            assert maybe == [] and len(links) < len(sets)
            assert {tuple(sorted(p)) for p in links} <= similar and groups_of(61, links) == groups_of(61, similar)
