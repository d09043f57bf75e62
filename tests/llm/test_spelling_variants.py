"""Spelling variants against a comparison of all pairs of words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from cardwatch.llm.spelling_variants import group_variants, near_words


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(rng, count):
    """Words over few letters, with copies that differ by an edit or two, and some very long ones."""
    words = set()
    while len(words) < count:
        word = "".join(rng.choice("abé") for _ in range(rng.choice([5, 6, 7, 8, 9, 11, 14, 40, 300])))
        for _ in range(3):
            words.add(word)
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "z"]) + word[at + rng.randrange(2):]
    return sorted(w for w in words if len(w) >= 5)


def test_near_words_equal_a_comparison_of_all_pairs(spark):
    words = made_up_words(random.Random(4), 600)
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    expected = {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and one_edit_apart(a, b)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_forms_and_roots(spark):
    counts = {"receive": 40, "recieve": 3, "receve": 7, "receves": 3, "recezes": 2, "colour": 6, "color": 6, "ÀPRES": 3, "four": 9}
    texts = [f"{w}1{w.upper() if w.isascii() else w}, " * (n // 2) + w * (n % 2) for w, n in counts.items()] + [None, "", "7 !"]
    docs = spark.createDataFrame([(None, t, 1) for t in texts], "doc_id long, text string, n int")
    found = {r.word: tuple(r)[1:] for r in group_variants(docs).collect()}
    assert found == {
        "receive": (None, "receive", 40, 1, None), "recieve": ("receve", "receive", 3, 1, 7),
        "receve": ("receive", "receive", 7, 3, 40), "receves": ("receve", "receive", 3, 1, 7),
        "colour": (None, "colour", 6, 1, None), "color": (None, "color", 6, 1, None), "Àpres": (None, "Àpres", 3, 0, None)}
    assert group_variants(docs.where("text is null")).count() == 0


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(2)
    words = made_up_words(rng, 60)
    text = [" ".join(rng.choice(words) for _ in range(50)) for _ in range(20)]
    n = {w: c for w, c in Counter(" ".join(text).split()).items() if c >= 3}
    found = group_variants(spark.createDataFrame([(t,) for t in text], "text string")).collect()
    assert {r.word: r.n for r in found} == n
    for r in found:
        near = sorted((-n[w], w) for w in n if one_edit_apart(w, r.word))
        assert r.n_near == len(near)
        assert r.form == (near[0][1] if near and -near[0][0] >= 2 * r.n else None)
