"""Toxicity of texts by a learned, weighted lexicon.

Texts are folded first: letters of other scripts that look Latin, and digits
and signs that stand for letters inside words. Entries are whole words or word
beginnings; an Aho-Corasick automaton finds all of them in one pass. An entry
counts only at a word's start, and not inside an exception: a pair of words
that is at home in harmless texts. The weights found are divided by a measure
of the text's length, and a logistic curve turns the rest into a score.

The lexicon, its weights, the exceptions and the curve are learned from a
bounded sample of labelled documents, counted by Spark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.llm.labelled import fold_of, labelled_sample
from immostar.llm.tables import documents

TOXIC = 0.7
SAMPLE = 20_000
STEMS = (4, 5, 6)

#: Cyrillic and Greek letters, and the Latin letters that they look like.
LOOKALIKES = dict(zip("авеікмнорстухѕјԁӏαβεικνορτυχ", "abeikmhopctyxsjdlabeikvoptux"))
#: Digits and signs written for letters inside words.
STAND_INS = dict(zip("013457@$", "oieastas"))

_TO_LATIN = str.maketrans(LOOKALIKES)
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"(?<=[^\W\d_])[013457@$]+(?=[^\W\d_])|(?<![\w@$])[013457@$](?=[^\W\d_]{2})")
_TO_LETTERS = str.maketrans(STAND_INS)


def folded(text: str) -> str:
    """Lower case, with look-alikes and stand-ins replaced by their letters."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(_TO_LATIN)
    return _DISGUISED.sub(lambda m: m[0].translate(_TO_LETTERS), text)


@dataclass
class Lexicon:
    """``entries``: weight of each whole word (``idiot ``) or beginning
    (``idio``). ``exceptions``: pairs of words that do not count."""

    entries: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    intercept: float = 0.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(entry.rstrip(), (len(entry.rstrip()), entry.endswith(" "), weight))
        found.make_automaton()
        return found

    def hits(self, text: str) -> dict[tuple[int, int], tuple[float, str, str]]:
        """Words of a folded text that entries match, by their place: the
        largest weight, and the word with the one before and the one after."""
        out: dict = {}
        if not self.entries:
            return out
        for end, (size, whole, weight) in self.automaton.iter(text):
            begin = end + 1 - size
            if (begin and text[begin - 1].isalpha()) or (whole and end + 1 < len(text) and text[end + 1].isalpha()):
                continue
            word = _WORD.match(text, begin)
            known = out.get(word.span())
            if known is None:
                before = _WORD.findall(text, max(0, begin - 40), begin)
                after = _WORD.search(text, word.end(), word.end() + 40)
                known = (weight, f"{before[-1] if before else ''} {word[0]}", f"{word[0]} {after[0] if after else ''}")
            out[word.span()] = (max(weight, known[0]), *known[1:])
        return out

    def strength(self, text: str) -> float:
        """Weights found in a text, by the logarithm of its length."""
        text = folded(text)
        total = sum(w for w, *pairs in self.hits(text).values() if self.exceptions.isdisjoint(pairs))
        return total / (1 + np.log1p(len(text) / 6)) if total else 0.0

    def scores(self, texts: list[str]) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        return 1 / (1 + np.exp(-(self.slope * np.array([self.strength(t) for t in texts], float) + self.intercept)))


def _counts(sample: DataFrame, terms_of) -> DataFrame:
    """In how many toxic and in how many other documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                seen[label].update(terms_of(folded(text or "")))
        terms = list(seen[0].keys() | seen[1].keys())
        for lo in range(0, len(terms), 50_000):
            part = terms[lo : lo + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *(pa.array([c[t] for t in part], pa.int64()) for c in seen)], ["term", "clean", "toxic"])

    parts = sample.select("text", "label").mapInArrow(count, "term string, clean long, toxic long")
    return parts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _terms(text: str) -> set[str]:
    words = set(_WORD.findall(text))
    return {w + " " for w in words} | {w[:n] for w in words for n in STEMS if len(w) >= n}


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE, entries: int = 2_000, odds: float = 20.0) -> Lexicon:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and at most ``sample_rows`` of their
    documents. An entry is in several toxic documents (two to five, as there
    are few or many of them) and ``odds`` times as common there; the ``entries`` strongest are kept. Without toxic examples
    every score is that of a clean text."""
    sample = labelled_sample(docs, labels, "toxic", sample_rows)
    n = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    weight = F.log(((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1)))
    found = _counts(sample, _terms).where(F.col("toxic") >= min(5, 2 + toxic // 200)).withColumn("weight", weight).where(F.col("weight") >= float(np.log(odds)))
    lexicon = Lexicon({r.term: r.weight for r in found.orderBy(F.desc("weight"), "term").limit(entries).collect()})

    pairs = _counts(sample, lambda text: {p for _, *own in lexicon.hits(text).values() for p in own})
    harmless = pairs.where("clean >= 3 and toxic = 0").orderBy(F.desc("clean"), "term").limit(entries)
    lexicon.exceptions = frozenset(r.term for r in harmless.collect())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [lexicon.strength(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.float64()), batch.column("label")], ["x", "label"])

    fit = np.array(sample.select("text", "label").mapInArrow(measure, "x double, label int").collect(), float).reshape(-1, 2)
    lexicon.slope, lexicon.intercept = _curve(fit[:, 0], fit[:, 1])
    return lexicon


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """The logistic curve whose value ``TOXIC`` lies where labels are told
    apart with the fewest errors, in the middle between the two sides."""
    order = np.argsort(x, kind="stable")
    x, y = np.concatenate([[0.0], x[order]]), np.concatenate([[0.0], y[order]])
    errors = np.cumsum(y) + (y == 0).sum() - np.cumsum(y == 0)
    errors[:-1][x[1:] == x[:-1]] = len(y) + 1  # a cut between equal values is none
    best = int(np.argmin(errors))
    cut = (x[best] + x[best + 1]) / 2 if best + 1 < len(x) else x[best] + 1.0
    slope = 4.0 / max(cut, 1e-6)
    return slope, float(np.log(TOXIC / (1 - TOXIC)) - slope * cut)


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; a null text is empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lexicon.scores(pc.fill_null(batch.column("text"), "").to_pylist()))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``TOXIC``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(lexicon.scores(pc.fill_null(batch.column("text"), "").to_pylist()) < TOXIC))

    return docs.mapInArrow(keep, docs.schema)


def held_out():
    """The third of the documents whose labels are never learned from."""
    return F.coalesce(fold_of("doc_id", 3) == 1, F.lit(False))


def document_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The lexicon that the labels teach, without those held out."""
    return learn_lexicon(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of the labels is held out of learning."""
    scores = toxicity_scores(documents(spark, data_dir), document_lexicon(spark, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
