"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained here with numpy, by backpropagation through time.  It gives
every byte of a text a distribution over languages; a text's distribution is the mean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .batches import with_text_columns
from .samples import held_out
from .words import _lower, text_bytes

#: Bytes that the network reads in one go; texts are cut into pieces of this length.
STEPS = 48
UNKNOWN = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """Weights: per direction, ``read`` (byte to gate inputs) and ``keep`` (state to gate inputs); ``out`` and ``bias``."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        make = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.languages, self.hidden = languages, hidden
        self.weights = [make(256, 3 * hidden, scale=0.5), make(256, 3 * hidden, scale=0.5),
                        make(hidden, 3 * hidden, scale=hidden ** -0.5), make(hidden, 3 * hidden, scale=hidden ** -0.5),
                        make(2 * hidden, len(languages), scale=0.3), np.zeros(len(languages), np.float32)]

    def states(self, data: np.ndarray, read: np.ndarray, keep: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each of the bytes ``data[t]``; ``trace`` gets what backpropagation needs."""
        h, size = np.zeros((data.shape[1], self.hidden), np.float32), self.hidden
        out = np.empty((*data.shape, size), np.float32)
        for t, byte in enumerate(data):
            x, u = read[byte], h @ keep
            gates = sigmoid(x[:, :2 * size] + u[:, :2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(x[:, 2 * size:] + reset * u[:, 2 * size:])
            if trace is not None:
                trace.append((h, update, reset, new, u[:, 2 * size:]))
            h = new + update * (h - new)
            out[t] = h
        return out

    def tag(self, data: np.ndarray, traces: tuple[list | None, list | None] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """States and language probabilities of every byte of ``data`` (position, piece)."""
        a, b, ka, kb, out, bias = self.weights
        both = np.concatenate([self.states(data, a, ka, traces[0]),
                               self.states(data[::-1], b, kb, traces[1])[::-1]], axis=2)
        logits = both @ out + bias
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        return both, p / p.sum(axis=2, keepdims=True)

    def gradients(self, data: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all positions, by weight."""
        traces: tuple[list, list] = ([], [])
        both, p = self.tag(data, traces)
        p[:, np.arange(len(label)), label] -= 1
        p /= p.shape[0] * p.shape[1]
        size, grads = self.hidden, [np.zeros_like(w) for w in self.weights]
        grads[4] = np.tensordot(both, p, axes=((0, 1), (0, 1)))
        grads[5] = p.sum(axis=(0, 1))
        above = p @ self.weights[4].T
        for way, (bytes_, errors) in enumerate(((data, above[:, :, :size]), (data[::-1], above[::-1, :, size:]))):
            keep, inputs = self.weights[2 + way], np.empty((*data.shape, 3 * size), np.float32)
            dh = np.zeros((data.shape[1], size), np.float32)
            for t in range(len(data) - 1, -1, -1):
                h, update, reset, new, own = traces[way][t]
                dh = dh + errors[t]
                dnew = dh * (1 - update) * (1 - new * new)
                dupdate = dh * (h - new) * update * (1 - update)
                dreset = dnew * own * reset * (1 - reset)
                inputs[t] = np.concatenate([dupdate, dreset, dnew], axis=1)
                du = np.concatenate([dupdate, dreset, dnew * reset], axis=1)
                grads[2 + way] += h.T @ du
                dh = dh * update + du @ keep.T
            np.add.at(grads[way], bytes_.ravel(), inputs.reshape(-1, 3 * size))
        return grads

    def train(self, data: np.ndarray, label: np.ndarray, rounds: int = 240, batch: int = 384, seed: int = 7) -> None:
        """Adam over random batches of the pieces ``data`` (piece, position)."""
        rng, rate = np.random.default_rng(seed), 0.03
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for i in range(1, rounds + 1):
            pick = rng.integers(0, len(data), batch)
            for w, g, m, s in zip(self.weights, self.gradients(data[pick].T, label[pick]), mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (1 - i / (rounds + 1)) * (m / (1 - 0.9 ** i)) / (np.sqrt(s / (1 - 0.99 ** i)) + 1e-8)

    def predict(self, texts: pa.Array, block: int = 1024) -> tuple[list[str], list[float]]:
        data, at = text_bytes(texts)
        data = _lower.astype(np.uint8)[data]
        sizes = np.diff(at)
        pieces = -(-sizes // STEPS)
        text = np.repeat(np.arange(len(texts)), pieces)
        begin = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STEPS + at[text]
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(text), block):
            own = text[i:i + block]
            spots = begin[i:i + block] + np.arange(STEPS)[:, None]
            inside = spots < at[own + 1]
            p = self.tag(np.where(inside, data[np.minimum(spots, len(data) - 1)], 0))[1]
            np.add.at(total, own, (p * inside[:, :, None]).sum(axis=0))
        best = total.argmax(axis=1)
        score = total[np.arange(len(best)), best] / np.maximum(sizes, 1)
        known = [any(map(str.isalpha, t or "")) for t in texts.to_pylist()]
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                [min(float(s), 1.0) if k else 0.0 for s, k in zip(score, known)])


def spread_pieces(text: Column, most: int) -> Column:
    """Pieces of ``STEPS`` characters from begin to end of a text: all of them, or ``most`` at equal distances."""
    number = F.least(F.ceil(F.length(text) / STEPS), F.lit(most))
    return F.transform(F.sequence(F.lit(0), number - 1),
                       lambda i: F.substr(text, F.floor(i * F.length(text) / number).cast("int") + 1, F.lit(STEPS)))


def fit(docs: DataFrame, per_language: int = 400, per_text: int = 64) -> ByteTagger | None:
    """Train on at most ``per_language`` documents of each language, none held out; None without any.

    Documents without id, text or language are left out.  The ids are chosen first, by their hashes, so no text is
    shuffled.  The training pieces come from the whole texts, at most ``per_text`` from each.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.col("text") != "") & F.col("doc_id").isNotNull() & ~held_out())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("lang", "doc_id").withColumn("nth", F.row_number().over(order))
              .where(F.col("nth") <= per_language))
    rows = (known.join(F.broadcast(chosen), ["lang", "doc_id"])
            .select("lang", "nth", F.posexplode(spread_pieces(F.col("text"), per_text)).alias("place", "text"))
            .orderBy("lang", "nth", "place", "text").collect())
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    pieces = np.frombuffer(b"".join(r.text.encode()[:STEPS].ljust(STEPS, b"\0") for r in rows), np.uint8).reshape(-1, STEPS)
    tagger = ByteTagger(languages)
    tagger.train(_lower.astype(np.uint8)[pieces], np.array([languages.index(r.lang) for r in rows]))
    return tagger


def identify_languages(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the text's bytes.

    Whole texts are read.  A null text, one without a letter, or any text when no
    language was learned gets ``und`` and score 0.
    """
    fields = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    if tagger is None:
        return with_text_columns(docs, fields, lambda: lambda t: [[UNKNOWN] * len(t), [0.0] * len(t)])
    sent = docs.sparkSession.sparkContext.broadcast(tagger)
    return with_text_columns(docs, fields, lambda: lambda texts: [*sent.value.predict(texts)])
