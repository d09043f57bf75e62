"""Quality grades by ordinal regression on hashed text.

One weight vector over hashed runs of three bytes is shared by all grades; ordered
thresholds cut its score into them (a cumulative-link model).  It yields the expected
grade and the probability of at least a given one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from .batches import with_text_columns
from .samples import labelled_sample
from .words import text_bytes

BUCKET_BITS = 11
BUCKETS = 1 << BUCKET_BITS


def buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that begin at each place; digits count as one, the last two places have a shorter run."""
    data = np.where((data >= 48) & (data < 58), 48, data).astype(np.uint32)
    data = np.concatenate([data, np.zeros(2, np.uint32)])
    runs = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class QualityModel:
    weights: np.ndarray  # by bucket, for the share of a text's runs
    thresholds: np.ndarray  # ascending, one less than there are grades

    def tails(self, score: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -30, 30)))

    def grade(self, texts: pa.Array) -> list:
        data, at = text_bytes(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets(data)], dtype=np.float64)])
        size = np.diff(at)
        # The two last runs reach into the next text; leave them out unless there are no others.
        ends = np.maximum(at[1:] - 2, at[:-1])
        score = (sums[ends] - sums[at[:-1]]) / np.maximum(ends - at[:-1], 1)
        tails = np.where(size[:, None] > 2, self.tails(score), 0.0)
        return [tails.sum(axis=1), [*tails]]


def histogram(texts: pa.Array) -> list:
    data, at = text_bytes(texts)
    found = buckets(data)
    return [[np.bincount(found[a:max(b - 2, a)], minlength=BUCKETS).astype(np.float32) / max(b - a - 2, 1)
             for a, b in zip(at[:-1].tolist(), at[1:].tolist())]]


def fit(docs: DataFrame, labels: DataFrame, grade: str | Column, rows: int = 3000, rounds: int = 400,
        shrink: float = 1e-4) -> QualityModel:
    """Fit on at most ``rows`` rated documents that are not held out; grades are whole numbers from 0.

    Without ratings, or if all are 0, every text gets grade 0.
    """
    sample = labelled_sample(docs, labels, grade, rows)
    got = with_text_columns(sample, StructType([StructField("shares", ArrayType(FloatType()))]), lambda: histogram) \
        .select("shares", "label").toArrow()
    y = np.array(got["label"].to_pylist(), np.int64)
    if not len(y) or y.max() == 0:
        return QualityModel(np.zeros(BUCKETS), np.array([np.inf]))
    x = np.stack(got["shares"].to_numpy()).astype(np.float64)
    scale = x.std(axis=0) + 1e-4
    x = x / scale
    top = int(y.max())
    # Thresholds are a first one and steps upward, which keeps them in order.
    w, first, steps = np.zeros(BUCKETS), 0.0, np.zeros(top - 1)
    mean, square = np.zeros(BUCKETS + top), np.zeros(BUCKETS + top)
    for i in range(1, rounds + 1):
        cuts = first + np.concatenate([[0.0], np.cumsum(np.exp(steps))])
        tail = 1 / (1 + np.exp(np.clip(cuts - (x @ w)[:, None], -30, 30)))
        tail = np.concatenate([np.ones((len(y), 1)), tail, np.zeros((len(y), 1))], axis=1)
        own = np.arange(len(y))
        mass = np.maximum(tail[own, y] - tail[own, y + 1], 1e-9)
        slope = tail * (1 - tail)
        d_score = (slope[own, y] - slope[own, y + 1]) / mass
        d_cut = np.zeros((len(y), top + 2))
        d_cut[own, y] -= slope[own, y] / mass
        d_cut[own, y + 1] += slope[own, y + 1] / mass
        d_cut = d_cut[:, 1:-1].mean(axis=0)
        g = np.concatenate([x.T @ d_score / len(y) - shrink * w, [d_cut.sum()],
                            np.exp(steps) * np.cumsum(d_cut[::-1])[::-1][1:]])
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        step = 0.02 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
        w, first, steps = w + step[:BUCKETS], first + step[BUCKETS], steps + step[BUCKETS + 1:]
    return QualityModel(w / scale, first + np.concatenate([[0.0], np.cumsum(np.exp(steps))]))


def grade_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``expected_grade`` and ``at_least``, the probabilities of at least grade 1, 2 and so on.

    Whole texts are read.  A null text, or one of fewer than three bytes, has grade 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    fields = StructType([StructField("expected_grade", DoubleType()), StructField("at_least", ArrayType(DoubleType()))])
    return with_text_columns(docs, fields, lambda: sent.value.grade)
