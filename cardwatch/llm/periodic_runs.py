"""Passages that repeat one sequence of words over and over, found in every text exactly.

A run is a longest stretch of words in which each word equals the one ``period`` words before it.
Its words are appended one by one.  A suffix automaton knows every sequence of words seen so far, and
a link-cut tree over its suffix links knows where each of them ended last: nodes that share that end
form one path.  Appending a word recolours the paths from its node to the root.  If a sequence of ``n`` words
ended ``d`` words earlier and ``d`` is at most ``n``, it is a square, and the run reaches from the
beginning of the earlier sequence to the new word.  The time for a text grows with its length times the logarithm of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .batches import with_text_columns
from .words import mix, ngram_hashes, split_words, text_bytes

#: A run has at least so many words, and its period occurs at least so many times.
MIN_WORDS, MIN_PERIODS = 24, 3

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and greatest length of each state, and the state of each beginning of ``words``."""
    steps: list[dict[int, int]] = [{}]
    link, length, states, new = [-1], [0], [], 0
    for word in words:
        at, new = new, len(link)
        steps.append({})
        link.append(0)
        length.append(length[at] + 1)
        states.append(new)
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at < 0:
            continue
        old = steps[at][word]
        if length[old] > length[at] + 1:
            split = len(link)
            steps.append(dict(steps[old]))
            link.append(link[old])
            length.append(length[at] + 1)
            link[old] = split
            while at >= 0 and steps[at].get(word) == old:
                steps[at][word] = split
                at = link[at]
            old = split
        link[new] = old
    return link, length, states


class LastEnds:
    """The tree of suffix links, cut into paths of states that ended last at the same word.

    Every path is a splay tree ordered by depth; ``end`` of its root holds for the whole path.
    State 0, the empty sequence, is left out and stands for "none".
    """

    def __init__(self, link: list[int]) -> None:
        self.up = [0, *link[1:]]
        self.higher, self.deeper, self.end = [0] * len(link), [0] * len(link), [-1] * len(link)

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        up, higher, deeper = self.up, self.higher, self.deeper
        while (p := up[x]) and (higher[p] == x or deeper[p] == x):
            g = up[p]
            if not g or higher[g] != p and deeper[g] != p:
                self.end[x] = self.end[p]
                self.rotate(x)
            else:
                if not (h := up[g]) or higher[h] != g and deeper[h] != g:
                    self.end[x] = self.end[g]
                self.rotate(p if (higher[p] == x) == (higher[g] == p) else x)
                self.rotate(x)

    def rotate(self, x: int) -> None:
        """Lift ``x`` above its parent."""
        up, higher, deeper = self.up, self.higher, self.deeper
        p = up[x]
        g = up[p]
        if higher[g] == p:
            higher[g] = x
        elif deeper[g] == p:
            deeper[g] = x
        near, far = (higher, deeper) if higher[p] == x else (deeper, higher)
        inner = near[p] = far[x]
        if inner:
            up[inner] = p
        far[x] = p
        up[p], up[x] = x, g

    def access(self, x: int, end: int) -> list[tuple[int, int]]:
        """Let all states from ``x`` to the root end at ``end``; gives (deepest state, earlier end) of each path met."""
        met, below = [], 0
        while x:
            self.splay(x)
            if self.end[x] >= 0:
                met.append((x, self.end[x]))
            if self.deeper[x]:
                self.end[self.deeper[x]] = self.end[x]
            self.deeper[x] = below
            below, x = x, self.up[x]
        self.end[below] = end
        return met


def runs_of(words: list[int], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run with at least ``min_words`` words and ``min_periods`` (two or more) periods."""
    link, length, states = suffix_automaton(words)
    ends, found = LastEnds(link), {}
    for i, state in enumerate(states):
        for at, end in ends.access(state, i):
            period = i - end
            size = length[at] + period
            if size >= min_words and size >= min_periods * period:
                found[i - size + 1, period] = size
    return sorted((start, size, period) for (start, period), size in found.items())


def repetitive_stretches(texts: pa.Array, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """(text, first word, end) of all stretches that can hold a run.

    In a run all but one period of words recur one period later.  So every word of it lies in a window of so many words that
    occurs again within the stretch, at a distance of at most one part in ``min_periods`` of it.
    """
    size = -(-min_words * (min_periods - 1) // min_periods)
    found = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    grams, stretch, rest = ngram_hashes(found.hashes, size), text, len(text) + 1
    while rest > (rest := np.count_nonzero(stretch >= 0)) > 0:
        room = np.bincount(stretch[stretch >= 0])
        at = np.flatnonzero((stretch[:len(grams)] == stretch[len(stretch) - len(grams):]) & (stretch[:len(grams)] >= 0))
        key = mix(grams[at] + stretch[at].astype(np.uint64))
        order = np.argsort(key, kind="stable")
        steps = np.full(len(at) + 1, len(text))  # from each occurrence of a window to the next one
        steps[1:-1] = np.where(np.diff(key[order]) == 0, np.diff(at[order]), len(text))
        at = at[order][np.minimum(steps[:-1], steps[1:]) * min_periods <= room[stretch[at[order]]]]
        edges = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + size, minlength=len(text) + 1)
        covered = np.cumsum(edges)[:-1] > 0
        first = covered & ~(np.concatenate([[False], covered[:-1]]) & (np.diff(stretch, prepend=-2) == 0))
        stretch = np.where(covered, np.cumsum(first) - 1, -1)
    if not rest:
        return []
    first, sizes = np.flatnonzero(np.diff(stretch, prepend=-1) * (stretch >= 0)), np.bincount(stretch[stretch >= 0])
    start = first - found.bounds[text[first]]
    return [*zip(text[first].tolist(), start.tolist(), (start + sizes).tolist())]


def collapse(texts: pa.Array, min_words: int, min_periods: int) -> tuple[list, list]:
    """The runs of each text, and its words without those that only repeat a period."""
    data, bounds = text_bytes(texts)
    data = data.tobytes()
    words = [data[a:b].split() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in words]
    for text, first, end in repetitive_stretches(texts, min_words, min_periods):
        codes: dict[bytes, int] = {}
        coded = [codes.setdefault(w, len(codes)) for w in words[text][first:end]]
        runs[text] += [(first + start, size, period) for start, size, period in runs_of(coded, min_words, min_periods)]
    for own, found in zip(words, runs):
        for start, size, period in found:
            own[start + period:start + size] = [None] * (size - period)
    return runs, [b" ".join(filter(None, own)).decode() for own in words]


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs``.

    ``runs`` lists every run of ``text`` as (start, length, period) in words, by start and then
    period; words are numbered from 0, separated by white space and compared exactly.  ``collapsed`` has the
    words that remain if each run keeps only its first period, joined by single spaces.  A
    null, empty or blank text has no runs and an empty ``collapsed``.  Columns with these names are replaced; all others pass.
    """
    fields = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
    return with_text_columns(docs, fields, lambda: lambda texts: collapse(texts, min_words, min_periods))
