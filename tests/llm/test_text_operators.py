"""The text operators against plain Python versions, on rows with nulls, empty
and repeated texts, repeated ids and extra columns. All texts are made up."""

import hashlib
import os
import random
import re
import string
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from immostar.llm import benchmark_leaks, edit_fingerprints, languages, mixing, near_duplicates, quality, repeated_spans, token_counts, token_files, toxicity
from immostar.llm.encoding import DEFAULT_TOKENIZER, Encoder
from immostar.sources.scratch import shared_folder

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, source string, n_words long, range string, key string"


def made_up_texts() -> list[tuple]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["È", "ñu", "Wort,"]
    base = [rng.choice(words) for _ in range(400)]
    texts = [None, "", " \n\t ", "one", "one two three", " ".join(base), " ".join(base), " ".join(base[:200])]
    for k in range(25):
        own = list(base)
        for _ in range(k * 2):
            own[rng.randrange(400)] = rng.choice(words)
        texts.append(" ".join(own))
    for _ in range(25):
        own = [rng.choice(words) for _ in range(rng.randint(3, 150))]
        at = rng.randrange(300)
        texts.append("\n".join(own + base[at : at + rng.choice([49, 50, 51, 80])] + own[:7]))
        texts.append(" ".join([*own[:9], "new"]))
    texts += ["same " * 120, "same " * 70, "x" * 5000, "a b c d e f", "A b C d e f"]
    rows = [(i * 3, t, rng.choice(["a", "b", None, "hot", "hot"]), 1, "r", "k") for i, t in enumerate(texts)]
    return rows + [rows[6], rows[-1]]


ROWS = made_up_texts()
TEXTS = [(r[0], r[1] or "") for r in ROWS]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids() -> list[tuple]:
    tokenizer = Tokenizer.from_file(os.path.expandvars(DEFAULT_TOKENIZER))
    return [(i, tokenizer.encode(t, add_special_tokens=False).ids) for i, t in TEXTS]


def test_encoder_equals_library():
    tokenizer, encoder, rng = Tokenizer.from_file(os.path.expandvars(DEFAULT_TOKENIZER)), Encoder(DEFAULT_TOKENIZER, False), random.Random(1)
    parts = [" ", "  ", "\n", "\r\n", "a", "don't", "x1", "²", "é", "日本", "<|endoftext|>", "!?", ". ", "\x1c", "\xa0", "​", "ß", "a b", "Ünï.,", "'s", "\x85"]
    parts += ["\n\n", "\t", "Wort", " the", "###", "\\", "]", "^_`", "{|}~", "<|", "|>", "endoftext"]
    for _ in range(6000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert encoder([text])[0] == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_long_texts_are_cut_without_changing_their_tokens():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(5000)]
    text = "".join(w + rng.choice([" ", " ", "\n", "  ", ", ", "\n\n"]) for w in rng.choices(words, k=500_000))
    assert len(text) > 2_000_000
    ids = Tokenizer.from_file(os.path.expandvars(DEFAULT_TOKENIZER)).encode(text, add_special_tokens=False).ids
    assert Encoder(DEFAULT_TOKENIZER, False)([text, ""]) == [np.array(ids, "<u4").tobytes(), b""]
    assert Encoder(DEFAULT_TOKENIZER, True)([text, ""]) == [len(ids), 0]


def test_token_counts(docs, nothing):
    found = sorted(map(tuple, token_counts.token_counts(docs, limit=100).collect()))
    assert found == sorted((i, len(t.encode()), len(ids), len(ids) > 100) for (i, t), (_, ids) in zip(TEXTS, library_ids()))
    assert token_counts.token_counts(nothing).collect() == []


def test_token_files_round_trip(spark, docs, nothing):
    folder = shared_folder(spark, "test-token-files")
    files = token_files.write_token_files(docs, folder, length=64)
    found = sorted(tuple(r)[:4] for r in token_files.read_token_files(files, folder).collect())
    start, expected = 0, []
    for (i, _), (_, ids) in sorted(zip(TEXTS, library_ids())):
        data = np.array([*ids, 0], "<u4")
        expected.append((i, start, len(data), zlib.crc32(data)))
        start += len(data)
    assert found == sorted(expected)
    assert token_files.files_and_index(nothing).collect() == []


def test_repeated_spans(docs, nothing):
    first, cut = {}, []
    for i, text in TEXTS:
        words = SPACED.findall(text)
        for k in range(len(words) - 49):
            first[tuple(words[k : k + 50])] = min(i, first.get(tuple(words[k : k + 50]), i))
    for i, text in TEXTS:
        words = SPACED.findall(text)
        stay = [True] * len(words)
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < i:
                stay[k : k + 50] = [False] * 50
        cut.append((i, len(words), stay.count(False), " ".join(w for w, s in zip(words, stay) if s)))
    assert sorted(map(tuple, repeated_spans.without_spans(docs, repeated_spans.repeated_spans(docs)).collect())) == sorted(cut)
    assert repeated_spans.repeated_spans(nothing).collect() == []


def test_benchmark_leaks(spark, docs, nothing):
    items = [(1, TEXTS[5][1][200:700]), (2, None), (None, "one"), (3, "one two"), (3, "one two"), (4, ""), (5, "È"), (12, TEXTS[40][1])]
    owners = defaultdict(set)
    for name, text in items:
        words = LETTERS.findall((text or "").translate(LOWER))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n and name else 0):
            owners[tuple(words[k : k + n])].add(str(name))
    expected = []
    for i, text in TEXTS:
        words = LETTERS.findall(text.translate(LOWER))
        hit, found = [0] * len(words), set()
        for n in {len(k) for k in owners}:
            for k in range(len(words) - n + 1):
                if (own := tuple(words[k : k + n])) in owners:
                    hit[k : k + n] = [1] * n
                    found |= owners[own]
        expected.append((i, len(words), sum(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, benchmark_leaks.benchmark_leaks(docs, benchmark).collect())) == sorted(expected)
    assert {r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).collect()} == {i for i, _, n, _ in expected if not n}
    assert benchmark_leaks.benchmark_leaks(nothing, benchmark).collect() == []
    assert all(r.n_hit == 0 for r in benchmark_leaks.benchmark_leaks(docs, benchmark.limit(0)).collect())


def test_near_duplicates(docs, nothing):
    sets = []
    for _, text in TEXTS:
        words = SPACED.findall(text.translate(LOWER))
        n = min(5, len(words))
        sets.append({tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set())
    group = {i: i for i, _ in TEXTS}
    for (i, _), one in zip(TEXTS, sets):
        for (j, _), two in zip(TEXTS, sets):
            if one and 100 * len(one & two) >= 75 * len(one | two) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted(map(tuple, found)) == sorted((i, len(s), group[i]) for (i, _), s in zip(TEXTS, sets))
    kept = near_duplicates.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert near_duplicates.near_duplicates(nothing).collect() == []


def test_sketches_never_part_small_sets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAST_EQUAL", near_duplicates.LISTS * near_duplicates.GROUP + 1)  # no sketches are close enough
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "other"]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1}


def test_fingerprints(docs, nothing):
    found = edit_fingerprints.edit_fingerprints(docs).collect()
    order, expected = sorted(TEXTS), []
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        expected.append((i, len(text), hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()))
    assert sorted(tuple(r)[:3] for r in found) == sorted(expected)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[15] == prints[18]  # equal texts
    assert edit_fingerprints.likeness(prints[15], prints[27]) > 0.6  # two words changed
    similar = {r.doc_id: r.similar_to for r in edit_fingerprints.similar_documents(edit_fingerprints.edit_fingerprints(docs)).collect()}
    assert similar[18] == 15
    assert edit_fingerprints.edit_fingerprints(nothing).collect() == []


def test_long_texts_fall_into_step_after_an_insertion():
    rng, found = random.Random(3), []
    for _ in range(20):
        text = "".join(rng.choice(string.ascii_lowercase + "   ") for _ in range(20_000))
        one, two = edit_fingerprints.fingerprints([text, text[:50] + "ten more. " + text[50:]])
        found.append(edit_fingerprints.likeness(one, two))
    assert np.mean(found) > 0.8


def altered(print_: str, rng: random.Random, share: float) -> str:
    """Each digit is drawn anew with a chance of ``share``."""
    return "".join(rng.choice("0123456789abcdef") if rng.random() < share else x for x in print_)


def test_similar_documents_are_linked_without_the_first(spark, monkeypatch):
    """Loose copies of one fingerprint; only each one's own copy is alike."""
    monkeypatch.setattr(edit_fingerprints, "BLOCK", 8)
    rng, prints = random.Random(4), {}
    base = altered("0" * 256, rng, 1)
    for i in range(60):
        loose = base[:200] + altered(base[200:], rng, 0.9)
        # Of each eight digits of the loose part, the copy has one that differs.
        prints[i], prints[100 + i] = loose, "".join("10"[x == "1"] if k in (*range(200, 204), *range(224, 228)) else x for k, x in enumerate(loose))
    group = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if edit_fingerprints.likeness(prints[i], prints[j]) >= edit_fingerprints.SIMILAR and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert len(set(group.values())) > 50
    found = edit_fingerprints.similar_documents(spark.createDataFrame(list(prints.items()), "doc_id long, fingerprint string")).collect()
    assert {r.doc_id: r.similar_to for r in found} == {i: g for i, g in group.items() if g < i}


def test_similar_documents_are_found_near_the_threshold(spark):
    """Pairs at a likeness of 0.75 to 0.8, against comparing each pair."""
    rng, prints, alike = random.Random(6), {}, 0
    while alike < 600:
        one = altered("0" * rng.randint(200, 330), rng, 1)
        two = altered(one, rng, 0.23)[: len(one) - rng.randint(0, 3)]
        if 0.75 <= edit_fingerprints.likeness(one, two) < 0.8:
            prints[2 * alike], prints[2 * alike + 1] = one, two
            alike += 1
    found = edit_fingerprints.similar_documents(spark.createDataFrame(list(prints.items()), "doc_id long, fingerprint string")).collect()
    assert all(r.doc_id == r.similar_to + 1 for r in found)
    assert len(found) >= 0.96 * alike


def test_source_mix(docs, nothing):
    mix = mixing.source_mix(docs).collect()
    assert sorted((r.doc_id, r.size) for r in mix) == sorted((i, len(SPACED.findall(t))) for i, t in TEXTS)
    sizes, targets = defaultdict(int), {}
    for r in mix:
        sizes[r.source] += r.size
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [3, 1, 2, 3]))
    fixed = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        level = (1.5 * sum(sizes.values()) - sum(fixed.values())) / sum(weights[s] for s in free)
        over = {s: 2 * sizes[s] for s in free if level * weights[s] > 2 * sizes[s]}
        if not over:
            break
        fixed.update(over)
    assert targets == pytest.approx({s: fixed.get(s, level * weights[s]) for s in sizes})
    assert sorted(map(str, mixing.source_mix(docs).collect())) == sorted(map(str, mix))
    assert mixing.source_mix(nothing).collect() == []
    assert "Python" not in mixing.source_mix(docs)._jdf.queryExecution().toString()


def test_learned_scores_on_held_out_documents(spark, data_root):
    """Accuracy on labels that the models have not seen."""
    data_dir = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    for found, label, least in ((toxicity.toxic_documents, "toxic", 0.95), (quality.document_quality, "quality", 0.93)):
        rows = found(spark, data_dir).where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
        assert rows.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least
    texts = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    rows = languages.document_languages(spark, data_dir).where("held_out").join(texts, "doc_id")
    assert rows.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.97


def test_learned_scores_of_odd_texts(spark, docs, nothing):
    """Null, empty and letterless texts get a score; so does every text when
    there is nothing to learn from."""
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for rows in (docs, nothing):
        assert toxicity.toxicity_scores(rows, toxicity.learn_lexicon(rows, labels)).where("score between 0 and 1").count() == rows.count()
        assert quality.quality_scores(rows, quality.learn_quality(rows, labels)).where("score between 0 and 1").count() == rows.count()
    found = {r.doc_id: r.lang_pred for r in languages.text_languages(docs, {"en": " one two ", "xx": " zzz "}).collect()}
    assert (found[0], found[3], found[6], found[9]) == ("und", "und", "und", "en")


def test_lexicon_sees_through_disguises():
    lexicon = toxicity.Lexicon({"badword ": 5.0, "vile": 4.0}, frozenset({"vile weather"}), 1.0, 0.0)
    assert lexicon.strength("such a b4dw0rd here") > 0
    assert lexicon.strength("such a bаdword here") > 0  # with a Cyrillic letter
    assert lexicon.strength("unvile badwords") == 0
    assert lexicon.strength("vile weather") == 0
    assert lexicon.strength("vilest of all") > 0


def test_cross_parsing_counts_longest_matches():
    automaton = languages.suffix_automaton("abcab")
    assert [languages.phrases(t, automaton) for t in ("abcab", "cabc", "abab", "xa", "")] == [1, 2, 2, 2, 0]


def test_signs_and_numbers_have_no_language(spark):
    rows = [(0, "½ ²"), (1, "Ⅻ 12 ½"), (2, "½ two"), (3, None)]
    found = languages.text_languages(spark.createDataFrame(rows, "doc_id long, text string"), {"en": " one two ", "xx": " zzz "})
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {0: "und", 1: "und", 2: "en", 3: "und"}
