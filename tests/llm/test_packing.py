"""Packed sequences against the tokenizer library. All texts are made up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from immostar.llm.encoding import DEFAULT_TOKENIZER
from immostar.llm.packing import TOKENIZER, packed_sequences
from immostar.llm.word_ids import WordIds

PARTS = ["word", "Word", "ÉTÉ", "élan", "é", "don't", "we'll", "'s", "x1", "12", "½", "日本", "<|endoftext|>", "<|ENDOFTEXT|>", "!?", ",", "×,", "—,", "İ", "Σ", "é", "́", "\xa0", "\x1c", "\x85", "​", "\x00"]


def made_up_text(rng: random.Random, most: int) -> str:
    return "".join(rng.choice(PARTS) + rng.choice(["", " ", " ", "\n", "\t "]) for _ in range(rng.randint(0, most)))


def test_word_ids_equal_library():
    import pyarrow as pa

    rng, tokenizer, encode = random.Random(8), Tokenizer.from_file(os.path.expandvars(TOKENIZER)), WordIds(TOKENIZER)
    texts = [made_up_text(rng, 12) for _ in range(3000)] + ["a b " * 700_000, None, "x" * 3000]
    found = [ids[lo:hi].tolist() for _, ids, at in encode(pa.array(texts)) for lo, hi in zip(at[:-1], at[1:])]
    for text, ids in zip(texts, found, strict=True):
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)[:200]


def check_pieces(rows: list, texts: list, length: int, segments: int, tokenizer: str = TOKENIZER) -> dict:
    """Pieces fill sequences without gaps and give back each text's ids."""
    sequences, examples = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        examples.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own[:-1]]).tolist()]
        assert sum(n for _, n in own) <= length and len(own) <= segments
    library = Tokenizer.from_file(os.path.expandvars(tokenizer))
    for i, text in texts:
        whole = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(examples.pop(i))
        assert [x for _, ids, _ in pieces for x in ids] == whole and {n for *_, n in pieces} == {len(whole)}
    assert not examples
    return {k: sum(n for _, n in own) for k, own in sequences.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    return [(i, made_up_text(rng, rng.choice([3, 30, 200]))) for i in range(900)] + [(900, None), (901, ""), (902, "long " * 5000)]


def test_sequences_are_full(spark, texts):
    table = spark.createDataFrame([(*r, 1, "x") for r in texts], "doc_id long, text string, start long, ids string").repartition(3)
    sizes = check_pieces(packed_sequences(table, length=256, segments=40).collect(), texts, 256, 40).values()
    padding = sum(256 - n for n in sizes if n & (n - 1))
    assert padding <= 0.01 * sum(sizes)
    assert packed_sequences(table.limit(0)).collect() == []


def test_other_tokenizers_encode_whole_texts(spark, texts):
    table = spark.createDataFrame(texts[-200:], "doc_id long, text string")
    check_pieces(packed_sequences(table, DEFAULT_TOKENIZER, length=512).collect(), texts[-200:], 512, 256, DEFAULT_TOKENIZER)


def test_prompts_bear_no_loss(spark):
    """Whole examples under all three limits."""
    rng = random.Random(7)
    rows = [(i, "ask " * rng.randint(0, 60), "say " * rng.randint(0, 20)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, question string, text string").coalesce(1)
    found = packed_sequences(table, prompt="question", length=128, segments=5, loss=40, cut=False).collect()
    assert sorted(r.doc_id for r in found) == list(range(600))
    loss, tokens, pieces = {}, {}, {}
    for r in found:
        _, question, answer = rows[r.doc_id]
        assert r.length == r.doc_tokens == question.count("ask") + answer.count("say") + 1
        for total, n in ((loss, answer.count("say") + 1), (tokens, r.length), (pieces, 1)):
            total[r.sequence_id] = total.get(r.sequence_id, 0) + n
    assert max(loss.values()) <= 40 and max(tokens.values()) <= 128 and max(pieces.values()) <= 5
    # No packing needs fewer sequences than the scarcest limit asks for.
    least = max(sum(loss.values()) / 40, sum(tokens.values()) / 128, 600 / 5)
    assert len(loss) <= 1.1 * least
    cut = packed_sequences(table, prompt="question", length=128, segments=5, loss=40).collect()
    assert len({r.sequence_id for r in cut}) <= 1.1 * least
    with pytest.raises(Exception, match="more than a sequence holds"):
        packed_sequences(table, length=4, cut=False).collect()
