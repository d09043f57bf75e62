"""Toxic passages as maximum-scoring segments of word log-odds.

Words and their beginnings are scored by their log-odds between toxic and other
documents under a Dirichlet prior; beginnings catch inflected forms.  Every maximal scoring segment of a text is found in one linear
scan.  The number of segments as good that chance would give in a text of this length (extreme-value
statistics) tells which are significant, and a logistic curve turns the best one
into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StructField, StructType)

from .batches import with_text_columns
from .logistic import logistic_curve
from .samples import labelled_sample
from .words import ALPHANUMERIC, Words, split_words

#: Bytes of the beginnings that are scored beside whole words.
STEMS = (4, 5, 6)
#: Parts of the sample; each is scored by a lexicon of the others, for calibration.
SIDES = 5
PASSAGES = StructField("passages", ArrayType(StructType([
    StructField("first_word", IntegerType()), StructField("n_words", IntegerType()), StructField("chance", DoubleType())])))


@dataclass
class ToxicityModel:
    words: np.ndarray  # sorted hashes of words and stems
    scores: np.ndarray  # their log-odds, where these are sure
    cost: float  # what every word of a segment costs
    decay: float = 1.0
    rate: float = 1.0  # segments of score s in n words by chance: rate * n * exp(-decay * s)
    intercept: float = -2.0
    slope: float = 1.0

    def word_scores(self, words: Words) -> np.ndarray:
        """Of every word: the log-odds of it or else of its longest known beginning, less the cost."""
        score = np.zeros(len(words.hashes))
        for hashes in (*words.stems, words.hashes) if len(self.words) else ():
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            score = np.where(self.words[at] == hashes, self.scores[at], score)
        return score - self.cost

    @staticmethod
    def segments(score: np.ndarray) -> list[tuple[int, int, float]]:
        """First word, end and score of every maximal scoring segment of a text.

        Only words with a positive score can begin or end one, so the scan steps from one to the next.
        """
        spots = np.flatnonzero(score > 0)
        total = np.concatenate([[0.0], np.cumsum(score)])
        found: list[tuple[int, int, float, float, int]] = []  # begin, end, sum before, sum at the end, nearest one with a lower sum before
        for i in spots.tolist():
            begin, low, high, near = i, float(total[i]), float(total[i + 1]), len(found) - 1
            while True:
                # Segments passed over here start from higher sums; no later search comes back to them.
                while near >= 0 and found[near][2] >= low:
                    near = found[near][4]
                if near < 0 or found[near][3] >= high:
                    break
                begin, _, low, _, earlier = found[near]
                del found[near:]
                near = earlier
            found.append((begin, i + 1, low, high, near))
        return [(a, b, high - low) for a, b, low, high, _ in found]

    def chance(self, score: float, n_words: int) -> float:
        return self.rate * n_words * math.exp(-min(self.decay * score, 700))

    def evidence(self, found: list[tuple[int, int, float]], n_words: int) -> float:
        """How unlikely the best segment is, as a negative logarithm; 0 without a surprising one."""
        best = max((s for _, _, s in found), default=0.0)
        return min(max(0.0, -math.log(max(self.chance(best, n_words), 1e-300))), 30.0) if best > 0 else 0.0

    def judge(self, texts: pa.Array, significant: float = 0.05) -> list[list]:
        words, scores, passages = split_words(texts, ALPHANUMERIC, STEMS), [], []
        each = self.word_scores(words)
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            found = self.segments(each[a:b])
            scores.append(1 / (1 + math.exp(-self.intercept - self.slope * self.evidence(found, b - a))))
            likely = [(x, y - x, self.chance(s, b - a)) for x, y, s in found]
            passages.append([{"first_word": x, "n_words": n, "chance": c} for x, n, c in likely if c < significant])
        return [scores, passages]


def distinct_words(sample: DataFrame) -> DataFrame:
    """Add ``found``, the hashes of the distinct words and stems of each text."""
    def words_of(texts: pa.Array) -> list:
        words = split_words(texts, ALPHANUMERIC, STEMS)
        every = (words.hashes, *words.stems)
        return [[np.unique(np.concatenate([h[a:b] for h in every])).view(np.int64) for a, b in zip(words.bounds[:-1], words.bounds[1:])]]
    return with_text_columns(sample, StructType([StructField("found", ArrayType(LongType()))]), lambda: words_of)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 12000, least: int = 5, prior: float = 2000.0,
        sure: float = 3.5, strong: float = 2.0, cost: float = 0.1) -> ToxicityModel:
    """Fit on a sample of at most ``rows`` labelled documents that are not held out.

    Words in fewer than ``least`` of them score nothing, nor do those whose log-odds
    are less than ``strong`` or than ``sure`` standard errors.  Without labels of both kinds no text is toxic.
    """
    # Equal texts fall on the same side, so a lexicon fitted without a side knows nothing of its documents.
    sample = (labelled_sample(docs, labels, F.col("toxic").cast("int"), rows)
              .withColumn("side", F.pmod(F.xxhash64("text"), F.lit(SIDES)).cast("int")))
    counted = (distinct_words(sample).select("side", "label", F.explode("found").alias("word"))
               .groupBy("word").agg(*(F.sum(F.when(F.col("side") == side, value)).cast("double").alias(f"{name}{side}")
                                      for side in range(SIDES) for name, value in (("toxic", F.col("label")), ("all", F.lit(1))))))
    names = [f"{name}{side}" for side in range(SIDES) for name in ("toxic", "all")]
    totals = np.array([x or 0.0 for x in counted.agg(*(F.sum(n) for n in names)).first()])
    often = counted.fillna(0.0).where(sum(F.col(n) for n in names[1::2]) >= least).toPandas()
    counts = often[names].to_numpy(float)

    def lexicon(without: int | None = None) -> ToxicityModel:
        columns = [2 * side for side in range(SIDES) if side != without]
        toxic, every = (counts[:, [c + i for c in columns]].sum(axis=1) for i in (0, 1))
        n_toxic, n_every = (totals[[c + i for c in columns]].sum() for i in (0, 1))
        if not 0 < n_toxic < n_every:
            return ToxicityModel(np.empty(0, np.uint64), np.empty(0), cost)
        expected = np.maximum(prior * every / n_every, 0.5)
        odds = (np.log((toxic + expected) / (n_toxic + prior - toxic - expected))
                - np.log((every - toxic + expected) / (n_every - n_toxic + prior - every + toxic - expected)))
        error = np.sqrt(1 / (toxic + expected) + 1 / (every - toxic + expected))
        keep = (every >= least) & (odds > np.maximum(strong, sure * error))
        words = often["word"].to_numpy(np.int64)[keep].view(np.uint64)
        order = np.argsort(words)
        return ToxicityModel(words[order], odds[keep][order], cost)

    return calibrated(lexicon(), [lexicon(side) for side in range(SIDES)], sample)


def calibrated(model: ToxicityModel, others: list[ToxicityModel], sample: DataFrame) -> ToxicityModel:
    """Set the chance statistics and the logistic curve of ``model``.

    ``others[side]`` scores the documents of a side and was fitted without them.
    """
    sent = sample.sparkSession.sparkContext.broadcast(others)

    def best_of(texts: pa.Array, sides: pa.Array) -> list[np.ndarray]:
        best, size = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for side, other in enumerate(sent.value):
            own = np.flatnonzero(sides.to_numpy() == side)
            words = split_words(texts.take(pa.array(own)), ALPHANUMERIC, STEMS)
            each = other.word_scores(words)
            for i, a, b in zip(own.tolist(), words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                best[i], size[i] = max((x for *_, x in other.segments(each[a:b])), default=0.0), b - a
        return [best, size]

    fields = StructType([StructField("best", DoubleType()), StructField("n", LongType())])
    got = with_text_columns(sample, fields, lambda: best_of, more=("side",)).select("best", "n", "label").toPandas()
    if not 0 < (got["label"] > 0).sum() < len(got):
        model.intercept = -5.0
        return model
    clean = got[got["label"] == 0]
    by_chance = clean["best"][clean["best"] > 0].to_numpy()
    if len(by_chance):  # the tail of such scores is exponential
        model.decay = float(1 / max(by_chance.mean() - by_chance.min(), 0.2))
        model.rate = float(len(by_chance) * math.exp(model.decay * by_chance.min()) / max(clean["n"].sum(), 1))
    else:
        model.rate = 1 / max(clean["n"].sum(), 1)
    x = np.array([model.evidence([(0, 0, s)], n) for s, n in zip(got["best"], got["n"])])
    model.intercept, model.slope = logistic_curve(x, (got["label"] > 0).to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``passages``, the significant toxic passages by word position.

    Whole texts are read.  Null and empty texts have no passage and the score of a text without one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, StructType([StructField("toxicity", DoubleType()), PASSAGES]),
                             lambda: sent.value.judge)
