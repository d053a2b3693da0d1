"""Listing versions, merged properties and proposed aliases against plain
Python versions."""

import os
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from immostar.operators.nearest_text import nearest_texts
from immostar.plans import aliases, history, relisted, staging
from immostar.plans import listings as L
from immostar.plans.quality import each_line_once
from immostar.sources.listings import FILE_ORDER, read_city_aliases, read_raw_stored, type_raw_columns


def plain_versions(lines: list) -> list[tuple]:
    out, known, last = [], {}, {}
    for r in sorted(lines, key=lambda r: (r.annonce_id, r.recu_le, r.fichier, r.ligne)):
        before = known.get(r.annonce_id)
        now = dict(before or dict.fromkeys(history.KNOWN_COLUMNS))
        now.update({c: r[c] for c in history.KNOWN_COLUMNS if r[c] is not None})
        if now != before:
            version = 1 if before is None else last[r.annonce_id][1] + 1
            if before is not None:
                last[r.annonce_id][9] = r.recu_le
            last[r.annonce_id] = [r.annonce_id, version, *now.values(), r.recu_le, None, 0]
            out.append(last[r.annonce_id])
        last[r.annonce_id][10] += 1
        known[r.annonce_id] = now
    return sorted(map(tuple, out), key=lambda r: r[:2])


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_history(spark, data_root, dataset):
    """At the larger size one id is posted in nearly every file, on lines
    that several tasks share."""
    data_dir = os.path.join(data_root, dataset)
    raw = type_raw_columns(each_line_once(read_raw_stored(spark, data_dir)))
    lines = L.typed_listings(raw, read_city_aliases(spark, data_dir), also=FILE_ORDER).replace("", None, ["ville"]).collect()
    found = history.build_listing_history(spark, data_dir)
    assert found.columns == ["annonce_id", "version", *history.KNOWN_COLUMNS, "valide_du", "valide_au", "n_lignes"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == plain_versions(lines)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abé日") for _ in range(rng.randint(0, 9)))
    known = list({word(): f"v{rng.randrange(40)}" for _ in range(300)}.items())
    texts = sorted({word() for _ in range(300)} | {"a" * 60})
    table = spark.createDataFrame([(t, i) for i, t in enumerate([*texts, None])], "t string, v long")
    found = nearest_texts(table, "t", spark.createDataFrame(known, "n string, city string"), "n", "city")
    expected = {t: min((edit_distance(t, n), v) for n, v in known) for t in texts}
    assert {r.t: (r.distance, r.city) for r in found.collect()} == {**expected, None: (None, None)}
    nothing = nearest_texts(table, "t", spark.createDataFrame([], "n string, city string"), "n", "city")
    assert {r.distance for r in nothing.collect()} == {None}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_proposed_aliases(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    known = {r.alias: r.ville for r in read_city_aliases(spark, data_dir).collect()}
    lines = type_raw_columns(each_line_once(read_raw_stored(spark, data_dir))).select("ville").collect()
    counts = Counter((r.ville or "").strip().lower() for r in lines)
    expected = []
    for text, n in counts.items():
        if text and text not in known:
            distance, city = min((edit_distance(text, a), v) for a, v in known.items())
            expected.append((text, n, distance, city if distance <= 2 else None))
    assert sorted(map(tuple, aliases.suggest_city_aliases(spark, data_dir).collect())) == sorted(expected)


@pytest.mark.parametrize("sizes", ["as found", "large"])
def test_merged_properties(spark, data_root, sizes):
    data_dir = os.path.join(data_root, "odd")
    typed = staging.type_listings(spark, data_dir)
    if sizes == "as found":
        groups, found = relisted.cluster_relisted_properties(spark, data_dir), relisted.merge_relisted_properties(spark, data_dir)
    else:  # groups larger than any in the data
        groups = typed.select("annonce_id", (F.crc32(F.col("annonce_id").cast("binary")) % 20).cast("string").alias("groupe"))
        found = relisted.merged_properties(typed, groups)
    group, members = {r.annonce_id: r.groupe for r in groups.collect()}, defaultdict(list)
    for r in typed.collect():
        members[group[r.annonce_id]].append(r)
    expected = []
    for g, rows in members.items():
        present = lambda c: [r[c] for r in rows if r[c] is not None]
        row = [g, len(rows)]
        for c in ("ville", "quartier", "type_bien", "transaction"):
            n = Counter(present(c))
            row.append(min(n, key=lambda v: (-n[v], v)) if n else None)
        row.append(statistics.median(present("surface")) if present("surface") else None)
        row += [round(statistics.median(present(c))) if present(c) else None for c in relisted.ROOM_AND_YEAR_COLUMNS]
        row += [f(present(c)) if present(c) else None for c in ("prix", "date_publication") for f in (min, max)]
        expected.append(tuple(row))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])
