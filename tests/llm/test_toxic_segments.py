"""Maximal scoring segments against their definition, and the time that they take."""

from __future__ import annotations

import random
import time

import numpy as np

from cardwatch.llm.toxicity import ToxicityModel


def plain_segments(score, first=0):
    """The best segment (the shortest of equals), then the same to its left and right."""
    sums = [0.0, *np.cumsum(score).tolist()]
    best = max(((sums[b] - sums[a], a - b, -a) for a in range(len(score)) for b in range(a + 1, len(score) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    a = -best[2]
    b = a - best[1]
    return [*plain_segments(score[:a], first), (first + a, first + b, best[0]), *plain_segments(score[b:], first + b)]


def test_segments_equal_a_plain_search():
    rng = random.Random(12)
    for _ in range(400):
        # Random fractions keep segments from having equal scores.
        score = [rng.choice([-1, -1, 1]) * (rng.randrange(1, 9) + rng.random()) for _ in range(rng.randrange(25))]
        found = ToxicityModel.segments(np.array(score))
        assert [x[:2] for x in found] == [x[:2] for x in plain_segments(score)]
        assert np.allclose([x[2] for x in found], [x[2] for x in plain_segments(score)])


def test_time_grows_with_the_number_of_toxic_words():
    def seconds(n):
        score = np.full(3 * n, -2.0)
        score[::3] = 3.0  # the gaps cost more than the words between them give
        start = time.process_time()
        assert len(ToxicityModel.segments(score)) == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(200_000) < 40 * max(seconds(20_000), 0.01)
