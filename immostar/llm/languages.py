"""Language of texts by cross-parsing.

A text is parsed with the language's own words: starting anywhere, take the
longest stretch that occurs in labelled text of that language, then go on
behind it. The language that needs the fewest phrases for the letters of the
text wins. A suffix automaton for each language holds all stretches of its
sample and finds the longest match in one walk.

Phrases end with their word, so the phrases of a word never change; each
worker parses a distinct word once and adds up what it remembers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostar.llm.labelled import fold_of
from immostar.llm.tables import documents

UNKNOWN = "und"
SAMPLE = 400
VOCABULARY = 4_000
MEMORY_WORDS = 500_000

_WORD = re.compile(r"[^\W\d_]+")
_SLOT = 40  # bits for the phrase count of one language


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of each state; every stretch of ``text``, and nothing else,
    can be read from state 0."""
    following: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for char in text:
        new = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and char not in following[state]:
            following[state][char] = new
            state = link[state]
        if state >= 0:
            target = following[state][char]
            if length[target] != length[state] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and following[state].get(char) == target:
                    following[state][char] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return following


def phrases(text: str, automaton: list[dict[str, int]]) -> int:
    """Longest matches, one after the other, that make up ``text``. A character
    that the automaton doesn't know is a phrase."""
    n = state = 0
    for char in text:
        further = automaton[state].get(char)
        if further is None:
            n += state > 0
            further = automaton[0].get(char)
            if further is None:
                n += 1
                further = 0
        state = further
    return n + (state > 0)


class Parser:
    """Parses texts in all languages at once. ``samples``: text by language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.automata = [suffix_automaton(samples[x]) for x in self.languages]
        self.known: dict[str, int] = {}

    def _parse(self, word: str) -> int:
        own = f" {word} "
        return sum(phrases(own, a) << (_SLOT * k) for k, a in enumerate(self.automata))

    def __call__(self, text: str) -> tuple[str, float]:
        """The language and how far it is ahead of the next, from 0 to 1."""
        words = _WORD.findall(text.lower())
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = self._parse(word)
        total = sum(map(known.__getitem__, words))
        counts = [(total >> (_SLOT * k)) & ((1 << _SLOT) - 1) for k in range(len(self.languages))]
        best = min(range(len(counts)), key=counts.__getitem__)
        others = counts[:best] + counts[best + 1 :]
        return self.languages[best], 1 - counts[best] / min(others) if others else 1.0


_parsers: dict[str, Parser] = {}


def learn_languages(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE, vocabulary: int = VOCABULARY) -> dict[str, str]:
    """A sample text for each language: the ``vocabulary`` words that are in most of
    at most ``sample_rows`` of its documents. ``labelled`` has ``doc_id`` and ``lang``."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.where(F.col("lang").isNotNull()).select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_rows).drop("place")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                seen.update((lang, w) for w in set(_WORD.findall((text or "").lower())))
        if seen:
            langs, words = zip(*seen)
            yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(words), pa.array(seen.values(), pa.int64())], ["lang", "word", "n"])

    words = docs.join(F.broadcast(chosen), "doc_id").select("text", "lang").mapInArrow(count, "lang string, word string, n long")
    words = words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    found = words.withColumn("place", F.row_number().over(best)).where(F.col("place") <= vocabulary).orderBy("lang", "place").collect()
    samples: dict[str, list[str]] = {}
    for row in found:
        samples.setdefault(row.lang, []).append(row.word)
    return {lang: f" {' '.join(own)} " for lang, own in samples.items()}


def text_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the lead over the second
    language) for every row. Null texts and texts without a letter are
    ``und``, with the score 0. Of equal languages the first by name wins."""
    key = str(hash(tuple(sorted(samples.items()))))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _parsers:
            _parsers.clear()
            _parsers[key] = Parser(samples)
        parser = _parsers[key]
        for batch in batches:
            found = [parser(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(parse, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of the labels is held out."""
    docs = documents(spark, data_dir)
    held_out = fold_of("doc_id", 5) == 0
    labelled = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang").where(~held_out)
    found = text_languages(docs, learn_languages(docs, labelled))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
