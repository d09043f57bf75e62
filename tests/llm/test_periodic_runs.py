"""Runs of repeated words against a search through all periods, on made-up texts."""

from __future__ import annotations

import random

from cardwatch.llm.periodic_runs import find_runs, runs_of


def plain_runs(words, min_words, min_periods):
    """Every stretch of each period that can't be extended, without those that have a smaller period."""
    found, n = {}, len(words)
    for period in range(1, n // min_periods + 1):
        first = 0
        while first < n - period:
            end = first
            while end < n - period and words[end] == words[end + period]:
                end += 1
            size = end - first + period
            if end > first and size >= max(min_words, min_periods * period):
                found.setdefault((first, size), period)
            first = end + 1
    return sorted((start, size, period) for (start, size), period in found.items())


def repetitive_text(rng, size):
    words = []
    while len(words) < size:
        part = [f"{rng.choice('aAbB')}{rng.randrange(3)}" for _ in range(rng.randrange(1, 12))]
        words += (part * rng.randrange(1, 9))[:rng.randrange(1, 70)]
    return words


def test_automaton_equals_a_plain_search():
    rng = random.Random(8)
    for _ in range(300):
        words = [int(w[1]) for w in repetitive_text(rng, rng.randrange(1, 120))]
        for limits in ((24, 3), (6, 2), (2, 2), (12, 4)):
            assert runs_of(words, *limits) == plain_runs(words, *limits)


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(9)
    texts = [" ".join(repetitive_text(rng, rng.randrange(200))) for _ in range(150)]
    texts += [None, "", " \t\n", "one", "again and " * 12, "no\x0bno " * 12, "é ü  " * 30_000]
    rows = find_runs(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, RUNS string")).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        words = (text or "").split()
        kept = [True] * len(words)
        expected = plain_runs(words, 24, 3) if len(words) < 1000 else [(0, len(words), 2)]
        for start, size, period in expected:
            kept[start + period:start + size] = [False] * (size - period)
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == " ".join(w for w, k in zip(words, kept) if k)
    assert find_runs(spark.createDataFrame([], "text string")).count() == 0
