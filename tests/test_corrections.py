"""Resent lines merged into staging, repaired fields, and the CSV export."""

import datetime as dt

from pyspark.sql import functions as F

from immostar.plans import corrections as C
from immostar.plans.listings import first_line_per_listing
from immostar.plans.quality import each_line_once, quarantine_of
from immostar.sources.catalog import Warehouse
from immostar.sources.listings import FILE_ORDER, LISTING_COLUMNS, RAW_STORED_SCHEMA, read_raw_stored, type_raw_columns


def line(id_, date, price, surface, file, n, day, *origin):
    return (id_, date, None, None, None, None, None, price, surface, None, None, None, None, file, n, dt.datetime(2024, 1, day), *origin)


def test_resent_lines_replace_what_they_answer(spark, tmp_path):
    raw = spark.createDataFrame(
        [
            line("1", "hier", "100", "50", "a", 1, 1),
            line("1", "2024-01-02", "120", "50", "b", 1, 2),
            line("2", "2024-01-01", "cher", "50", "a", 2, 1),
            line("3", "2024-01-01", "100", "50", "a", 3, 1),
        ],
        RAW_STORED_SCHEMA,
    )
    resent = [
        line("1", "2024-01-01", "101", None, "f", 1, 5, "a", 1),
        line("1", "2024-01-01", "102", None, "g", 1, 6, "a", 1),  # the later answer wins
        line("2", "2024-01-01", "cher", "50", "f", 2, 5, "a", 2),
        line("9", "2024-01-01", "1", "50", "f", 3, 5, "a", 2),
        line("3", "2024-01-01", "1", "50", "f", 4, 5, "a", 3),
        line("3", "2024-01-01", "1", "50", "f", 5, 5, None, None),
    ]
    wh = Warehouse(spark, str(tmp_path / "wh"), tag="resent")
    C.publish_staged_lines(raw, wh)
    batch = lambda rows: spark.createDataFrame(rows, C.CORRECTION_SCHEMA)
    staged = lambda: sorted((r.annonce_id, r.date_publication, r.prix, r.surface) for r in wh.table(*C.STAGED_LINES).collect())
    expected = [("1", "2024-01-01", 102.0, None), ("2", "2024-01-01", None, 50.0), ("3", "2024-01-01", 100.0, 50.0)]
    for rows in (resent, resent, resent[:1]):  # again, and an older answer alone
        C.merge_corrections(batch(rows), wh)
        assert staged() == expected
        assert sorted((r.ligne, r.raison) for r in wh.table(*C.REFUSED).collect()) == [
            (2, "still unreadable"), (3, "another listing"), (4, "no quarantined line"), (5, "no quarantined line")
        ]
        assert {r.ligne: r.reponse and r.reponse.fichier for r in wh.table(*C.QUARANTINE).collect()} == {1: "g", 2: None}


def test_merge_equals_staging_of_corrected_lines(spark, sf0001):
    """Correcting every delivered line first, then staging, gives the same rows,
    also after an export to CSV."""
    raw, resent = each_line_once(read_raw_stored(spark, sf0001)), each_line_once(C.read_corrections(spark, sf0001))
    bad = quarantine_of(raw).select(F.col("fichier").alias("fichier_origine"), F.col("ligne").alias("ligne_origine"), "annonce_id")
    readable = resent.join(quarantine_of(resent), ["fichier", "ligne"], "left_anti")
    counting = readable.join(bad, ["fichier_origine", "ligne_origine", "annonce_id"], "left_semi")
    best = {}
    for r in sorted(counting.collect(), key=lambda r: tuple(r[c] for c in FILE_ORDER)):
        best[r.fichier_origine, r.ligne_origine] = r
    rows = [tuple((best.get((r.fichier, r.ligne)) or r)[c] for c in LISTING_COLUMNS) + (r.fichier, r.ligne, r.recu_le) for r in raw.collect()]
    assert best
    expected = first_line_per_listing(type_raw_columns(spark.createDataFrame(rows, RAW_STORED_SCHEMA)))
    expected = sorted(map(repr, expected.collect()))
    assert sorted(map(repr, C.quarantine_reprocess(spark, sf0001).collect())) == expected
    assert sorted(map(repr, C.export_staging_csv(spark, sf0001).collect())) == expected


def test_fields_in_other_common_forms(spark):
    cases = [
        ("5/3/2024", "env. 1 250 000 dh", "80", dt.date(2024, 3, 5), 1250000.0, 80.0, True),
        ("2024-3-05 10:20:30", "12.5DH", "N/A", dt.date(2024, 3, 5), 12.5, None, True),
        ("30/02/2024", "100", "80 m2", None, 100.0, None, False),
        ("2024-03-05", "DH", "80", dt.date(2024, 3, 5), None, 80.0, False),
        ("5/3/24", None, "80", None, None, 80.0, False),
    ]
    raw = spark.createDataFrame([line("1", d, p, s, "a", n, 1) for n, (d, p, s, *_) in enumerate(cases)], RAW_STORED_SCHEMA)
    got = C.repaired_lines(raw).orderBy("ligne").collect()
    assert [(r.date_publication, r.prix, r.surface, r.repare) for r in got] == [tuple(c[3:]) for c in cases]
