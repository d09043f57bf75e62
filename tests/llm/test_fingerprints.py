"""Fingerprints against the exact weighted Jaccard similarity, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from cardwatch.llm.fingerprints import SAMPLES, add_fingerprints, likeness


def similarity(a: str, b: str) -> float:
    def bag(text):
        found = Counter()
        for word in re.findall(r"[^\x20\x09-\x0d]+", text.lower()):
            found[word] += len(word.encode())
        return found

    a, b = bag(a), bag(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_estimates_the_weighted_similarity(spark):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        words = [f"w{rng.randrange(10 ** rng.randrange(1, 5))}" for _ in range(rng.randrange(5, 300))]
        other = [w if rng.random() < i / 120 else f"v{rng.randrange(1000)}" for w in words]
        rows.append((" ".join(words), "\n".join(other), i))
    made = add_fingerprints(spark.createDataFrame(rows, "text string, other string, FINGERPRINT int"),
                            {"text": "fingerprint", "other": "second"})
    assert made.columns == ["text", "other", "fingerprint", "second"]
    errors = [r.near - similarity(r.text, r.other)
              for r in made.select("text", "other", likeness("fingerprint", "second").alias("near")).collect()]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert max(map(abs, errors)) < 4 * 0.5 / SAMPLES ** 0.5


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "One\tone", "one one", "é" * 300, "long " * 50_000, "x" * 200_000]
    rows = add_fingerprints(spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id int, text string")).orderBy("doc_id").collect()
    found = [r.fingerprint for r in rows]
    assert found[:len(texts)] == found[len(texts):]
    assert found[0] == found[1] == found[2] == "00" * SAMPLES
    assert found[4] == found[5] and len({*found}) == len(texts) - 3
    assert add_fingerprints(spark.createDataFrame([], "text string")).count() == 0
