"""Document fingerprints by consistent weighted sampling.

A text is a bag of words.  A word weighs as many bytes as all of its occurrences take, so short
common words count for little.  Each of ``SAMPLES`` samples draws one word of the text, with
gamma-distributed random numbers that depend only on the word and the sample.  Two texts draw the
same word, at the same level of weight, with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.  The share of equal
samples estimates it, with a standard error of at most 0.045.

Fingerprints depend on the text alone, so those of later documents can be compared with stored ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .batches import SLICE_BYTES, with_text_columns
from .words import BASE, U, mix, split_words

SAMPLES = 128
#: Each sample leaves one of so many marks, written as two hexadecimal digits; 00 stands for a text without words.
MARKS = 255


def uniform(first: int, n: int) -> np.ndarray:
    """``n`` numbers strictly between 0 and 1, always the same ones for the same ``first``."""
    return ((mix(np.arange(first * n + 1, (first + 1) * n + 1, dtype=U) * U(BASE)) >> U(11)).astype(float) + 0.5) * 2.0 ** -53


@lru_cache(maxsize=1)
def random_numbers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """2^16 draws of a rate and the logarithm of a scale, both gamma-distributed with shape 2, and of a uniform shift."""
    u = [uniform(i, 1 << 16) for i in range(5)]
    found = -np.log(u[0] * u[1]), np.log(-np.log(u[2] * u[3])), u[4]
    return tuple(x.astype(np.float32) for x in found)


def ranks(words: np.ndarray, log_weights: np.ndarray, sample: int) -> np.ndarray:
    """The rank of each weighted word in one sample.  The lowest rank of a text wins.

    It depends on the word and its level of weight alone, so it also tells which of them was drawn.
    """
    multiplier = int(mix(np.array([sample + 1], U) * U(BASE))[0]) | 1
    at = (words * U(multiplier) >> U(48)).astype(np.intp)
    rate, log_scale, shift = (x.take(at) for x in random_numbers())
    return log_scale - rate * (np.floor(log_weights / rate + shift) - shift + np.float32(1))


def fingerprint_texts(*columns: pa.Array) -> list[list[str]]:
    """The fingerprint of each text in each column; all zeros for a text without words."""
    texts = pa.chunked_array([c.cast(pa.large_string()) for c in columns]).combine_chunks()
    found = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    order = np.lexsort((found.hashes, text))
    text, hashes, sizes = text[order], found.hashes[order], (found.ends - found.starts)[order].astype(np.int64)
    new = np.flatnonzero(np.diff(text, prepend=-1).astype(bool) | (hashes != np.roll(hashes, 1)))
    lowest = np.zeros((SAMPLES, len(texts)), np.float32)
    if len(new):
        text, hashes, weights = text[new], hashes[new], np.add.reduceat(sizes, new)
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        # Words that have the same weight in several texts are ranked once for all of them.
        _, kept, place = np.unique(hashes + mix(weights.view(U)), return_index=True, return_inverse=True)
        hashes, log_weights = hashes[kept], np.log(weights[kept]).astype(np.float32)
        for sample in range(SAMPLES):
            lowest[sample, text[begins]] = np.minimum.reduceat(ranks(hashes, log_weights, sample).take(place), begins)
    marks = mix(lowest.view(np.uint32).astype(U)) % U(MARKS) + U(1)
    marks[:, np.diff(found.bounds) == 0] = 0
    data = np.ascontiguousarray(marks.T.astype(np.uint8)).tobytes().hex()
    width = 2 * SAMPLES
    made = [data[i:i + width] for i in range(0, len(data), width)]
    return [made[i:i + len(columns[0])] for i in range(0, len(made), len(columns[0]))] or [[] for _ in columns]


def add_fingerprints(docs: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Add a fingerprint for each column of texts; ``columns`` maps text columns to new ones.

    By default ``text`` gets ``fingerprint``.  Words are separated by white space and compared
    without the case of A-Z.  Null, empty and blank texts have a fingerprint of zeros.  Equal texts have equal
    fingerprints.  Columns with the names of new ones are replaced; all others pass.
    """
    columns = columns or {"text": "fingerprint"}
    first, *more = columns
    fields = StructType([StructField(name, StringType()) for name in columns.values()])
    return with_text_columns(docs, fields, lambda: fingerprint_texts,
                             column=first, more=tuple(more), limit=SLICE_BYTES // (2 * len(columns)))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The similarity that two fingerprints tell, from 0 to 1; null if one is null.

    It is the share of equal marks, less those that different words have in common by chance.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    def eight_marks(x: Column, i: Column) -> Column:
        return F.conv(F.substr(x, i, F.lit(16)), 16, -10).cast("long")

    # Marks are compared eight at a time; the lowest bit of each then gathers all bits that differ.
    starts = F.sequence(F.lit(1), F.lit(2 * SAMPLES), F.lit(16))
    bits = F.transform(starts, lambda i: eight_marks(a, i).bitwiseXOR(eight_marks(b, i)))
    for n in (4, 2, 1):
        bits = F.transform(bits, lambda x: x.bitwiseOR(F.shiftrightunsigned(x, n)))
    different = F.reduce(bits, F.lit(0), lambda n, x: n + F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101))))
    equal = SAMPLES - different
    return F.when(a == b, 1.0).when(a != b, F.greatest(F.lit(0.0), (equal / SAMPLES * MARKS - 1) / (MARKS - 1)))
