"""Split many texts into words and hash the words with numpy, without a Python step per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, U)

#: Bytes of words: all but white space; and letters, digits and all bytes beyond ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[128:] = ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_lower = np.arange(256)
_lower[65:91] += 32
BYTE_HASH = mix(np.arange(1, 257, dtype=U) * U(BASE))[_lower]


class Words(NamedTuple):
    """Words of consecutive texts: ``bounds[i]:bounds[i + 1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    stems: tuple[np.ndarray, ...] = ()


def powers(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.full(n, U(BASE))
        _powers[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
    return _powers[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's bounds; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, stems: tuple[int, ...] = ()) -> Words:
    """Words are the longest runs of ``word_bytes``; hashes ignore the case of A-Z.

    Equal words have equal 64-bit hashes in every task, so they can be joined on.
    ``stems`` names numbers of bytes; the beginnings of so many bytes are hashed too.
    """
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)  # a text ends here and another begins
    cut[at] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    power = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(BYTE_HASH[data] * power[:-1], out=sums[1:])

    # Bring every word to the same power, then take that power, which depends on the batch, out again.
    level, back = power[len(data) - starts], U(pow(BASE, -len(data), 1 << 64))
    hashed = [mix((sums[to] - sums[starts]) * level * back) for to in (ends, *(np.minimum(ends, starts + n) for n in stems))]
    return Words(hashed[0], starts, ends, np.searchsorted(starts, at), tuple(mix(h + U(n)) for h, n in zip(hashed[1:], stems)))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of n words, by its first word; runs may cross texts."""
    if len(hashes) < n:
        return np.empty(0, U)
    out = np.zeros(len(hashes) - n + 1, U)
    for j in range(n):
        out = out * U(BASE) + hashes[j:len(hashes) - n + 1 + j]
    return mix(out + U(n))
