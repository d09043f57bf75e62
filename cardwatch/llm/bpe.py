"""Byte-level BPE: texts to token ids and back, with the merges done by numpy.

The distinct pre-tokens of a batch are encoded together.  Their bytes lie in one
flat array; each round finds the lowest-ranked pair of every word by binary search
over the sorted pair keys and merges it wherever it occurs in that word.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from .batches import with_text_columns

#: How byte-level BPE vocabularies of this kind cut texts into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
RUN = regex.compile(r"\p{White_Space}*+\P{White_Space}++|\p{White_Space}++")
#: Bytes of memory for the runs of text whose ids a task keeps; beyond it, it starts anew.  RUN_BYTES is what a run takes besides its letters.
KEPT_BYTES, RUN_BYTES = 64 << 20, 160
NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such vocabularies: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """A byte-level BPE vocabulary read from a tokenizer's JSON text."""

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        self.size = max([*vocab.values(), *(x["id"] for x in spec["added_tokens"])]) + 1
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.pre_tokens = regex.compile(PRE_TOKEN).findall
        self.forget()
        spelt = [b""] * self.size
        for token, i in vocab.items():
            spelt[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            spelt[i] = token.encode()
        self.spelling = np.frombuffer(b"".join(spelt), np.uint8)
        self.lengths = np.array([len(x) for x in spelt], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], NO_RANK)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and each word's bounds among them."""
        data = [w.encode() for w in words]
        symbols = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(x) for x in data])
        rank = np.full(len(symbols), NO_RANK, np.int32)  # of the pair that begins here
        changed = np.arange(len(symbols))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            changed = changed[changed + 1 < len(symbols)]
            rank[changed] = np.where(word[changed] == word[changed + 1],
                                     self.pair_ranks(symbols[changed], symbols[changed + 1]), NO_RANK)
            rank[-1] = NO_RANK
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            over = lowest == NO_RANK
            done.append((word[over], symbols[over]))
            hit = np.flatnonzero((rank == lowest) & ~over)
            # Of overlapping pairs, as in "aaa", every second one is merged, from the left.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            over[hit + 1] = True
            keep = ~over
            at = np.cumsum(keep)[hit] - 1
            changed = np.concatenate([at, at[at > 0] - 1])
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
        word = np.concatenate([w for w, _ in done]) if done else np.empty(0, np.int64)
        order = np.argsort(word, kind="stable")
        ids = np.concatenate([s for _, s in done])[order] if done else word
        return ids.astype(np.int32), np.searchsorted(word[order], np.arange(len(words) + 1))

    def learn(self, runs: list[str]) -> None:
        """Encode runs of text that were not met before, and append them to the known ones."""
        words = [self.pre_tokens(r) for r in runs]
        ids, bounds = self.encode_words([w for own in words for w in own])
        bounds = bounds[np.cumsum([0, *map(len, words)])]
        for i, run in enumerate(runs):
            if run in self.special:
                ids = np.concatenate([ids[:bounds[i]], np.array([self.special[run]], np.int32), ids[bounds[i + 1]:]])
                bounds[i + 1:] += 1 - (bounds[i + 1] - bounds[i])
        self.bounds = np.concatenate([self.bounds, bounds[1:] + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.bounds, self.kept = np.empty(0, np.int32), np.zeros(1, np.int64), 0

    def runs(self, text: str) -> list[str]:
        """White space and what follows up to the next white space; no pre-token crosses these cuts."""
        if self.split is None or not self.split.search(text):
            return RUN.findall(text)
        out, at = [], 0
        for m in self.split.finditer(text):
            out += [*RUN.findall(text[at:m.start()]), m[0]]
            at = m.end()
        return out + RUN.findall(text[at:])

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; a null text has none."""
        if self.kept > KEPT_BYTES:
            self.forget()
        before, codes = len(self.known), []
        for text in texts.to_pylist():
            codes.append(np.array([*map(self.known.__getitem__, self.runs(text or ""))], np.int64))
        new = [*islice(self.known, before, None)]
        self.learn(new)
        self.kept += sum(map(len, new)) + RUN_BYTES * len(new)
        code = np.concatenate([*codes, np.empty(0, np.int64)])
        flat, size = ragged(self.ids, self.bounds[code], self.bounds[code + 1] - self.bounds[code])
        total = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *map(len, codes)])]
        return pa.ListArray.from_arrays(pa.array(total, pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: pa.Array) -> list[str]:
        """The text that each list of ids spells; bytes that are no UTF-8 become U+FFFD."""
        flat, size = ids.flatten().to_numpy(zero_copy_only=False), pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        data, width = ragged(self.spelling, self.begins[flat], self.lengths[flat])
        ends = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(size)]).astype(np.int64)]
        data = data.tobytes()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def ragged(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[begins[i]:begins[i] + sizes[i]]`` in a row, and their sizes."""
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)
    return values[at], sizes


@lru_cache(maxsize=2)
def vocabulary(spec: str) -> BytePairs:
    return BytePairs(spec)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, to ``docs``.

    Special tokens that occur in a text as strings get their own id; none are
    added.  A null or empty text has an empty list.  The vocabulary file is read
    once by the caller and travels with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = StructType([StructField("ids", ArrayType(IntegerType()))])
    return with_text_columns(docs, fields, lambda: lambda texts: [vocabulary(spec.value).encode(texts)])


def decode_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text spelt by the column ``ids``; special tokens are kept, null ids spell nothing."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = StructType([StructField("decoded", StringType())])
    return with_text_columns(docs, fields, lambda: lambda ids: [vocabulary(spec.value).decode(ids)], column="ids")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add both ``ids`` and ``decoded``, as the two functions above do, in one step and with one vocabulary in memory."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def both(texts: pa.Array) -> list:
        ids = vocabulary(spec.value).encode(texts)
        return [ids, vocabulary(spec.value).decode(ids)]

    return with_text_columns(docs, StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]), lambda: both)
