"""Text quality from trusted and unlabelled text.

Positive-unlabelled learning: documents known to be good are the positives;
all other documents are a mixture of good and bad ones. With the share of good
documents known, the risk on bad ones is that on unlabelled text less the part
that good text has in it. That difference must not fall below zero, or the
model would fit noise; where it does, the step goes the other way (the
non-negative risk estimator).

The model is additive over measures of a text's style: letters, signs, capitals,
repeated words and lines. Each measure is cut at quantiles of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.llm.labelled import fold_of, labelled_sample
from immostar.llm.tables import documents
from immostar.llm.words import word_blocks

GOOD = 0.3
SAMPLE = 15_000
BINS = 16
STEPS = 1_500

_KINDS = np.zeros(256, np.int64)
_KINDS[[*range(0x41, 0x5B)]] = 1  # capitals
_KINDS[[*range(0x30, 0x3A)]] = 2  # digits
_KINDS[[ord(c) for c in ".,;:'\"-()?\n"]] = 3  # usual signs
_KINDS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 4  # unusual signs
_KINDS[0x20] = 5
N_STYLES = 12


def styles(column: pa.Array) -> np.ndarray:
    """``N_STYLES`` measures of each text, all zero for an empty one."""
    parts = [np.zeros((0, N_STYLES))]
    for block in word_blocks(column):
        out = np.zeros((block.rows(), N_STYLES))
        hashes, kinds = block.hashes(), _KINDS[block.data]
        again = np.zeros(len(hashes))
        again[1:] = hashes[1:] == hashes[:-1]
        sizes = block.ends - block.starts
        lead, tail = kinds[block.starts], kinds[block.ends - 1]
        inner = np.minimum(block.starts + 1, block.ends - 1)
        for i, (lo, hi) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())):
            n = hi - lo
            if not n:
                continue
            own = kinds[block.starts[lo] : block.ends[hi - 1]]
            share = np.bincount(own, minlength=6) / len(own)
            seen, counts = np.unique(hashes[lo:hi], return_counts=True)
            out[i] = [
                *share[1:5],
                np.log1p(n),
                sizes[lo:hi].mean(),
                again[lo + 1 : hi].mean() if n > 1 else 0.0,
                len(seen) / n ** 0.9,
                counts.max() / n,
                (tail[lo:hi] == 4).mean(),
                ((lead[lo:hi] == 1) & (kinds[inner[lo:hi]] == 1) & (sizes[lo:hi] > 1)).mean(),
                (sizes[lo:hi] == 1).mean(),
            ]
        parts.append(out)
    return np.concatenate(parts)


@dataclass
class QualityModel:
    """``cuts``: limits of the bins of each measure; ``weights``: of each bin."""

    cuts: np.ndarray
    weights: np.ndarray
    intercept: float

    def levels(self, x: np.ndarray) -> np.ndarray:
        """The number, over all measures, of the bin that each value lies in."""
        bins = [np.searchsorted(c, v, "right") + k * (BINS + 1) for k, (c, v) in enumerate(zip(self.cuts, x.T))]
        return np.stack(bins, 1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[self.levels(x)].sum(1) + self.intercept, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, rate: float = 0.05) -> QualityModel:
    """Minimise the non-negative risk with the sigmoid loss, by Adam."""
    everything = np.concatenate([positive, unlabelled])
    # Half of the limits lie in the outer tenths, where odd texts are.
    tails = np.array([0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.88, 0.9, 0.93, 0.95, 0.98, 0.99, 0.995])
    model = QualityModel(np.quantile(everything, tails, axis=0).T, np.zeros(N_STYLES * (BINS + 1)), 0.0)
    p, u = model.levels(positive), model.levels(unlabelled)
    w = np.zeros(len(model.weights) + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)

    def part(levels: np.ndarray, sign: int) -> tuple[float, np.ndarray]:
        """Mean loss of taking rows for good (1) or bad (-1), and its gradient."""
        loss = 1 / (1 + np.exp(np.clip(sign * (w[levels].sum(1) + w[-1]), -30, 30)))
        slope = -sign * loss * (1 - loss) / len(levels)
        grad = np.bincount(levels.ravel(), np.repeat(slope, levels.shape[1]), len(w))
        grad[-1] = slope.sum()
        return loss.mean(), grad

    for step in range(1, steps + 1):
        (_, good), (as_bad, good_as_bad), (bad, others_as_bad) = part(p, 1), part(p, -1), part(u, -1)
        rest = others_as_bad - prior * good_as_bad
        grad = prior * good + rest if bad - prior * as_bad >= 0 else -rest
        grad = grad + 1e-5 * w
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    model.weights, model.intercept = w[:-1], float(w[-1])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality``): at most ``sample_rows`` labelled
    documents and as many others. The share of good documents is estimated
    from the labels. The intercept puts the score ``GOOD`` where the labels are
    told apart best. Without any good example all texts score the same."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.FixedSizeListArray.from_arrays(pa.array(styles(batch.column("text")).ravel()), N_STYLES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([values, batch.column("label")], ["x", "label"])

    kinds = "x array<double>, label int"
    known = labelled_sample(docs, labels, "quality", sample_rows).select("text", "label").mapInArrow(measure, kinds).toPandas()
    web = docs.select("doc_id", F.lit(0).alias("quality"))
    web = labelled_sample(docs, web, "quality", sample_rows).select("text", "label").mapInArrow(measure, kinds).toPandas()
    x, y = np.array(known["x"].tolist()).reshape(-1, N_STYLES), known["label"].to_numpy(int)
    if not (y == 1).any():
        return QualityModel(np.zeros((N_STYLES, BINS)), np.zeros(N_STYLES * (BINS + 1)), 0.0)
    prior = (y.sum() + 1) / (len(y) + 2)
    model = fit(x[y == 1], np.array(web["x"].tolist()).reshape(-1, N_STYLES), prior)
    if (y == 0).any():
        raw = model.weights[model.levels(x)].sum(1)
        order = np.argsort(raw, kind="stable")
        right = np.cumsum(y[order] == 0) / (y == 0).sum() - np.cumsum(y[order] == 1) / y.sum()
        best = int(np.argmax(right))
        cut = (raw[order][best] + raw[order][min(best + 1, len(raw) - 1)]) / 2
        model.intercept = float(np.log(GOOD / (1 - GOOD)) - cut)
    return model


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; a null text is empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(styles(batch.column("text"))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out of learning."""
    docs = documents(spark, data_dir)
    held_out = fold_of("doc_id", 5) == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scores = quality_scores(docs, learn_quality(docs, labels))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
