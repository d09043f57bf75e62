"""Find benchmark passages in documents by winnowed fingerprints.

Of the k-word hashes in every window of ``span`` words the smallest is kept.  A
document and a benchmark item that share ``span`` words in a row share such a
fingerprint, so none is missed.  A shared fingerprint is extended to its whole
window, which must be one of an item.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from .batches import with_text_columns
from .words import ALPHANUMERIC, U, ngram_hashes, split_words

SPAN = 13
#: Bytes of benchmark text that tasks hold at once; a larger benchmark is handled in several passes.
BLOCK_BYTES = 64 << 20

FIELDS = StructType([
    StructField("n_words", LongType()),
    StructField("hits", ArrayType(StructType([StructField("begin", IntegerType()), StructField("end", IntegerType())]))),
    StructField("items", ArrayType(StringType()))])


def windows(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each run of ``span`` words: its hash and its fingerprint, the smallest hash of k words in it."""
    k = (span + 1) // 2
    grams = ngram_hashes(hashes, k)
    whole = ngram_hashes(hashes, span)
    least = grams[:len(whole)].copy()
    for j in range(1, span - k + 1):
        np.minimum(least, grams[j:j + len(whole)], out=least)
    return whole, least


class Windows(NamedTuple):
    """Benchmark windows of one length: sorted fingerprints, sorted window hashes, and the items of each of these."""

    span: int
    prints: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


def index_items(names: list[str | None], texts: list[str | None], span: int) -> tuple[list[str | None], list[Windows]]:
    """An item with fewer words than ``span``, but not none, is one window."""
    words = split_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
    found: dict[int, list] = {}
    for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if b > a:
            whole, least = windows(words.hashes[a:b], size := min(span, int(b - a)))
            found.setdefault(size, []).append((whole, least, np.full(len(whole), i)))
    out = []
    for size, parts in sorted(found.items()):
        whole, least, item = map(np.concatenate, zip(*parts))
        order = np.argsort(whole, kind="stable")
        hashes, first = np.unique(whole[order], return_index=True)
        out.append(Windows(size, np.unique(least), hashes, np.append(first, len(order)), item[order]))
    return names, out


def member(sorted_values: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Places of ``x`` among the sorted values, or -1."""
    at = np.minimum(np.searchsorted(sorted_values, x), len(sorted_values) - 1)
    return np.where(sorted_values[at] == x, at, -1)


def mark(texts: pa.Array, names: list[str | None], index: list[Windows], hits: list, items: list) -> list[list]:
    words = split_words(texts, ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    covered = np.zeros(len(text) + 1, np.int64)
    found: list[set[str]] = [set(x or ()) for x in items]
    for own, spans in enumerate(hits):  # of earlier passes
        for x in spans or ():
            covered[words.bounds[own] + x["begin"]] += 1
            covered[words.bounds[own] + x["end"]] -= 1
    for w in index:
        whole, least = windows(words.hashes, w.span)
        # Neighbouring windows mostly share their fingerprint, so each run of equal ones is looked up once.
        run = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        alike = np.repeat(member(w.prints, least[run]) >= 0, np.diff(run, append=len(least)))
        at = np.flatnonzero(alike & (text[:len(whole)] == text[w.span - 1:]))
        place = member(w.hashes, whole[at])
        at, place = at[place >= 0], place[place >= 0]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + w.span, -1)
        for own, p in set(zip(text[at].tolist(), place.tolist())):
            found[own].update(names[i] for i in w.items[w.bounds[p]:w.bounds[p + 1]] if names[i] is not None)
    inside = np.cumsum(covered)[:-1] > 0
    # Spans end where their text does.
    new = np.diff(text, prepend=-1) != 0
    begins = np.flatnonzero(inside & (new | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1 if len(inside) else begins
    spans: list[list] = [[] for _ in range(len(texts))]
    for a, b, own in zip(begins.tolist(), ends.tolist(), text[begins].tolist()):
        spans[own].append({"begin": a - int(words.bounds[own]), "end": b - int(words.bounds[own])})
    return [np.diff(words.bounds), spans, [sorted(x) for x in found]]


def blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[list, list]]:
    """Item ids and texts, in runs of at most ``limit`` bytes of text or a single item."""
    names, texts, held = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        size = len(row.text or "") * 4
        if names and held + size > limit:
            yield names, texts
            names, texts, held = [], [], 0
        names.append(row.item)
        texts.append(row.text)
        held += size
    yield names, texts


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``hits`` (spans of words that lie in a benchmark window) and ``items`` (ids of the items hit).

    Words are runs of letters and digits, without regard to the case of A-Z.  Documents
    are read where they lie; nothing is shuffled.  A benchmark of more than ``block_bytes``
    takes one pass over the documents for each such block.  Null texts have no words.
    An item without an id marks words but isn't listed.
    """
    empty = docs.drop("hits", "items").withColumns({f.name: F.lit(None).cast(f.dataType) for f in FIELDS.fields[1:]})
    for i, (names, texts) in enumerate(blocks(benchmark, block_bytes)):
        if i:
            empty = empty.checkpoint()
        index = docs.sparkSession.sparkContext.broadcast(index_items(names, texts, span))
        empty = with_text_columns(empty, FIELDS, lambda index=index: lambda texts, hits, items: mark(
            texts, *index.value, hits.to_pylist(), items.to_pylist()), more=("hits", "items"))
    return empty


def is_contaminated(one_in: int = 20):
    """True where at least one word in ``one_in`` lies in a benchmark window."""
    hit = n_hit()
    return (hit > 0) & (hit * one_in >= F.col("n_words"))


def n_hit():
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"])
