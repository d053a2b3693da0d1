"""Rows that the filtering steps keep, on tables with repeated ids and with
columns named like their own helpers. All texts are made up."""

from collections import Counter

from immostar.llm.benchmark_leaks import benchmark_leaks, without_leaks
from immostar.llm.mixing import mixed_rows, source_mix
from immostar.llm.near_duplicates import first_of_each_group

SCHEMA = "doc_id long, text string, source string, node long, taken_id long, Copies long, copy string, hit_id long, _id long"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 3, "x", 4, 5) for r in rows], SCHEMA)


def words(name, n=30):
    return " ".join(f"{name}{i}" for i in range(n))


def test_different_texts_of_one_id_stay(spark):
    rows = [(1, words("a"), "s"), (1, words("b"), "s"), (1, words("a"), "s"), (2, words("b"), "s"), (3, None, "s"), (None, words("a"), "s"), (4, words("c"), "s"), (4, None, "s")]
    docs = table(spark, rows)
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    assert set(found.values()) == {1}
    assert {t for _, t in found} == {words("a"), words("b"), words("c"), None}
    assert (1, words("a")) in found and (None, words("a")) in found and (4, words("c")) in found
    assert first_of_each_group(docs.limit(0)).collect() == []


def test_mix_repeats_whole_rows(spark):
    docs = table(spark, [(i, words("w", 1 + i % 7), "ab"[i % 3 == 0]) for i in range(60)])
    mixed = mixed_rows(docs)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r.copies for r in source_mix(docs).collect()}
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in copies.items() if n})


def test_leaks_go_whatever_the_columns(spark):
    docs = table(spark, [(1, words("a"), "s"), (2, words("b"), "s")])
    benchmark = spark.createDataFrame([(7, words("b", 12))], "item_id long, text string")
    assert [r.doc_id for r in without_leaks(docs, benchmark).collect()] == [1]
    assert without_leaks(docs.limit(0), benchmark).collect() == []


def test_a_passage_of_many_items_is_found_in_many_documents(spark):
    phrase = words("shared", 12)
    items = spark.createDataFrame([(i, f"{words(f'i{i}x', 9)} {phrase} {words(f'j{i}x', 9)}") for i in range(60)], "item_id long, text string")
    texts = [(i, f"{words(f'd{i}x')} {phrase} {words(f'e{i}x')}") for i in range(80)]
    docs = spark.createDataFrame([*texts, texts[0], (0, "another text"), (None, phrase)], "doc_id long, text string")
    found = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in benchmark_leaks(docs, items).collect())
    everyone = tuple(sorted(str(i) for i in range(60)))
    assert found == Counter([*[(i, 72, 12, everyone) for i in range(80)], (0, 72, 12, everyone), (0, 2, 0, ()), (None, 12, 12, everyone)])
