"""Quality rules for prose: length, repetition, and distance from how a language's texts look.

Two histograms of a document are compared with those of all documents of a language by Jensen-Shannon
distance: the shares of the language's most common words, and those of character classes.
All of it is column expressions and aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8
LEAST_WORDS = 20
#: Documents with fewer words are too short for their histograms to mean anything.
LEAST_WORDS_TO_COMPARE = 50
FARTHEST_CHARACTERS, FARTHEST_WORDS = 0.25, 0.3
#: Capitals, digits, sentence marks and other symbols; beside them white space is counted, and the rest are other letters.
CHARACTER_CLASSES = [r"\p{Lu}+", r"\p{Nd}+", r"[.,;:?!'\"()\-]+", r"[^\p{L}\p{M}\p{Nd}\x20\x09-\x0D.,;:?!'\"()\-]+"]


class Reference(NamedTuple):
    """How the texts of a language look: the shares of its most common words, and of character classes."""
    words: dict[str, float]
    characters: list[float]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def count_of(text: Column, pattern: str) -> Column:
    """Characters of ``text`` in matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a run of eight that occurs at least twice."""
    def covered(windows: Column) -> Column:
        places = let(F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
                     lambda s: F.transform(F.filter(s, lambda x, j: (F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False)))
                                                    | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))),
                                           lambda x: x["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(F.array_sort(places), start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")), lambda a: a["n"])

    def of(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                              lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(WINDOW))))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long")))

    return F.when(F.size(words) > WINDOW, let(F.transform(words, lambda w: F.xxhash64(w)), of)).otherwise(F.lit(0).cast("long"))


def split_words(text: Column) -> Column:
    """The runs without white space; splitting at one plain character is much faster than at a pattern."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def marks_of(text: Column) -> Column:
    """``text`` without the small letters and spaces that make up most of it, for counting all other characters."""
    return F.regexp_replace(text, "[a-z ]+", "")


def class_counts(length: Column, words: Column, marks: Column) -> Column:
    """Characters in each class and of white space."""
    return F.array(*(count_of(marks, c) for c in CHARACTER_CLASSES), length - F.length(F.array_join(words, "")))


def learn_references(docs: DataFrame, common: int = 40, least_words: int = 2000) -> dict[str, Reference]:
    """The reference of every ``lang`` of ``docs``, from all words and characters of its texts.

    Each has its ``common`` most frequent words, without regard to case.  Languages with fewer than ``least_words`` words have none.
    """
    known = docs.where("lang is not null and text is not null")
    classes = range(len(CHARACTER_CLASSES) + 1)
    found = known.select("lang", F.length("text").alias("length"), marks_of(F.col("text")).alias("marks"), split_words(F.col("text")).alias("words"))
    found = found.select("lang", "length", F.size("words").alias("n"), class_counts(F.col("length"), F.col("words"), F.col("marks")).alias("c"))
    sizes = found.groupBy("lang").agg(F.sum("length").alias("length"), F.sum("n").alias("n"), *(F.sum(F.col("c")[i]).alias(f"c{i}") for i in classes))
    sizes = {r.lang: r for r in sizes.where(F.col("n") >= least_words).collect()}
    words = known.where(F.col("lang").isin([*sizes])).select("lang", F.explode(split_words(F.lower("text"))).alias("word"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = (words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
           .withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= common).collect()) if sizes else []
    return {lang: Reference({t.word: t.n / size.n for t in top if t.lang == lang}, [size[f"c{i}"] / size.length for i in classes])
            for lang, size in sorted(sizes.items())}


def divergence(p: Column, q: float | Column) -> Column:
    """What one share of a document and of a reference add to their Jensen-Shannon divergence, in bits."""
    q = F.lit(q) if isinstance(q, float) else q
    return (F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0) + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0)) / 2


def distance(total: Column, shares: int, size: Column) -> Column:
    """The distance for a divergence, less what chance gives a text of this size that has so many shares."""
    return F.sqrt(F.greatest(total - (shares - 1) / (8 * math.log(2)) / F.greatest(size, F.lit(1)), F.lit(0.0)))


def word_distance(runs: Column, n_words: Column, listed: list[str], reference: Reference) -> Column:
    """Distance of the shares of a language's common words and of all others.

    ``runs`` has the place in ``listed`` and the number of each common word of the document.
    """
    shares = [reference.words.get(w, 0.0) for w in listed]
    expected = F.array(*map(F.lit, shares))

    def add(found: Column, run: Column) -> Column:
        p, q = run["n"] / n_words, F.get(expected, run["at"])
        return F.when(q > 0, F.struct((found["d"] + divergence(p, q) - q / 2).alias("d"), (found["p"] + p).alias("p"))).otherwise(found)

    # Words that the document lacks add half their share.
    start = F.struct(F.lit(sum(shares) / 2).alias("d"), F.lit(0.0).alias("p"))
    return F.aggregate(runs, start, add, lambda found: distance(
        found["d"] + divergence(F.greatest(1 - found["p"], F.lit(0.0)), 1 - sum(shares)), len(reference.words) + 1, n_words))


def common_word_runs(words: Column, listed: list[str]) -> Column:
    """(at, n) of each of the ``listed`` words that occurs: its place in the list and its number."""
    def of(found: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(1), F.size(found)), lambda i: ~F.get(found, i - 1).eqNullSafe(F.get(found, i)))
        return let(ends, lambda e: F.transform(e, lambda end, i: F.struct(
            (F.array_position(F.lit(listed), F.get(found, end - 1)).cast("int") - 1).alias("at"),
            (end - F.coalesce(F.get(e, i - 1), F.lit(0))).alias("n"))))

    found = F.array_sort(F.filter(F.transform(words, lambda w: F.lower(w)), lambda w: w.isin(listed)))
    none = F.array().cast("array<struct<at: int, n: int>>")
    return let(found, lambda f: F.when(F.size(f) > 0, of(f)).otherwise(none))


def measure_quality(docs: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """Add counts, distances and the verdicts ``base_failed`` and ``kept`` to ``docs``.

    Words are runs without white space.  ``base_failed``: fewer than 20 words, or over
    30 % of them in repeated runs of eight.  ``kept``: not so, and, from 50 words on, neither
    histogram is too far from that of the nearest language.  Null texts have no words and fail.
    Documents whose ``lang`` has no reference are not compared; those without ``lang`` are compared with all.
    Columns of ``docs`` with the names of new ones, or with names that begin with ``_quality``, are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    listed = sorted({w for r in references.values() for w in r.words})
    out = docs.withColumns({
        "_quality_words": split_words(text), "_quality_length": F.length(text), "_quality_marks": marks_of(text),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    words, length, marks, classes = (F.col(f"_quality_{name}") for name in ("words", "length", "marks", "classes"))
    out = out.withColumns({
        "_quality_classes": class_counts(length, words, marks), "n_symbols": count_of(marks, r"[#*$%&|<>]+").cast("long"),
        "n_words": F.size(words).cast("long"), "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_repeat_words": words_in_repeated_windows(words),
        "_quality_runs": common_word_runs(words, listed) if listed else F.lit(None)})
    shares = [classes[i] / F.greatest(length, F.lit(1)) for i in range(len(CHARACTER_CLASSES) + 1)]
    shares.append(1 - sum(shares[1:], shares[0]))

    def character_distance(reference: Reference) -> Column:
        expected = [*reference.characters, max(1 - sum(reference.characters), 0.0)]
        return distance(sum((divergence(p, float(q)) for p, q in zip(shares, expected)), F.lit(0.0)), len(expected), length)

    nearest = {
        "character_distance": [character_distance(r) for r in references.values()],
        "word_distance": [word_distance(F.col("_quality_runs"), F.greatest("n_words", F.lit(1)), listed, r) for r in references.values()]}
    out = out.withColumns({name: F.array_min(F.array(*found)) if found else F.lit(None).cast("double") for name, found in nearest.items()})
    out = out.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    has_lang = any(c.lower() == "lang" for c in docs.columns)
    unknown = F.coalesce(~F.col("lang").isin(list(references)), F.lit(False)) if has_lang and references else F.lit(not references)
    near = (F.col("character_distance") <= FARTHEST_CHARACTERS) & (F.col("word_distance") <= FARTHEST_WORDS)
    return out.withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < LEAST_WORDS_TO_COMPARE) | unknown | near)).drop(
        *(c for c in out.columns if c.startswith("_quality")))


def sound_prose(docs: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """The measured documents that are kept.

    The filter needs the row number, which keeps the optimizer from moving it below the
    measurements and computing these once more for each place where the verdict uses them.
    """
    found = measure_quality(docs, references).withColumn("_row", F.monotonically_increasing_id())
    return found.where(F.col("kept") & (F.col("_row") >= 0)).drop("_row")
