"""Spelling variants: frequent words that differ by one letter, and the form that each of them goes back to.

The vocabulary is stored as the edges of a trie, a table of (node, label, child).  Every word walks down the
trie together with all others: its states (word, position, node, edits) are joined with the
edges of their nodes, level by level.  A state follows its own letters or spends its only edit, and a
state with an edit that ends where a word of the trie ends has found a neighbour.

One edit leaves the first or the last half of a word as it is.  So words enter the trie at their middle,
once as they are and once reversed, which keeps the states few.  Levels are single letters at first and grow with depth,
so that long words take few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def level_depths(longest: int = 1 << 31) -> list[int]:
    """Depths at which the trie has nodes: 2, 3, ... 8, 10, 12, 15 and so on, a quarter deeper each time."""
    depths = [2]
    while depths[-1] < longest:
        depths.append(depths[-1] + max(1, depths[-1] // 4))
    return depths


def next_depth(depth: Column) -> Column:
    return depth + F.greatest(F.lit(1), F.floor(depth / 4).cast("int"))


def letter_bit(letter: Column) -> Column:
    """One of 64 bits for a letter; several letters may share it."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of the words of all texts that have so many letters and occurrences.

    Words are the longest runs of letters up to U+00FF; only A-Z lose their case.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"), 1)).alias("word"))
    return (found.where(F.length("word") >= min_letters)
            .select(F.translate("word", UPPER, LOWER).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def both_ways(words: DataFrame) -> DataFrame:
    """Every word as it is and reversed (``back``)."""
    ways = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("text")),
                   F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text")))
    return words.select(F.inline(ways))


def trie_edges(ways: DataFrame) -> DataFrame:
    """Edges (back, node, label, ends, after) of the trie; a node is the text that leads to it.

    ``ends`` marks edges to the end of a word, ``after`` has the bits of the letters that follow the others.
    """
    depths = F.filter(F.array(*map(F.lit, level_depths())), lambda d: d < F.length("text"))
    steps = ways.select("back", "text", F.explode(depths).alias("depth"))
    size = next_depth(F.col("depth")) - F.col("depth")
    after = F.substr("text", F.col("depth") + size + 1, F.lit(1))
    return (steps.select("back", F.substr("text", F.lit(1), F.col("depth")).alias("node"),
                         F.substr("text", F.col("depth") + 1, size).alias("label"),
                         (F.col("depth") + size >= F.length("text")).alias("ends"),
                         F.when(after != "", letter_bit(after)).otherwise(0).alias("after"))
            .groupBy("back", "node", "label", "ends").agg(F.bit_or("after").alias("after")))


def enter(ways: DataFrame) -> DataFrame:
    """The first states: every word without an edit, at the deepest level within its half."""
    half = F.floor((F.length("text") + F.col("back").cast("int")) / 2).cast("int")
    depth = F.array_max(F.filter(F.array(*map(F.lit, level_depths())), lambda d: d <= half))
    return ways.select("back", "text", depth.alias("position"), F.substr("text", F.lit(1), depth).alias("node"),
                       F.lit(0).alias("edits"), F.lit(False).alias("found"))


def step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one level deeper.

    A replaced letter counts only from the smaller word to the larger, an additional one only from the shorter to the
    longer: the pair is the same from the other side.
    """
    size = next_depth(F.length("node")) - F.length("node")
    own = F.substr("text", F.col("position") + 1, size)
    left = F.length("text") - F.col("position")
    exact = states.where("edits = 0 and not found")
    onward = (exact.where(left >= size)
              .select("back", "text", (F.col("position") + size).alias("position"), F.concat("node", own).alias("node"),
                      "edits", "found"))

    def fits(position: Column) -> Column:
        """Whether a word can go on from the end of an edge: both end there, or its next letter may follow."""
        following = F.substr("text", position + 1, F.lit(1))
        return F.when(F.col("ends"), position == F.length("text")).otherwise(
            (position < F.length("text")) & (F.col("after").bitwiseAND(letter_bit(following)) != 0))

    def one_edit(letters: Column) -> Column:
        passed = F.substr("text", F.col("position") + 1, letters)
        return (F.length("label") == 1) | (F.levenshtein(passed, F.col("label"), 1) == 1)

    wide = F.length("label")
    replaced = fits(F.col("position") + wide) & (F.col("label") > own) & one_edit(wide)
    added = fits(F.col("position") + wide - 1) & one_edit(wide - 1)
    moves = F.filter(F.array(F.when(replaced, wide), F.when(added, wide - 1)), lambda m: m.isNotNull())
    edited = (exact.join(edges, ["back", "node"]).where(replaced | added)
              .select("back", "text", "position", F.explode(moves).alias("moved"), "node", "label", "ends"))
    rest = (states.where("edits = 1 and not found")
            .select("back", "text", "position", "node", own.alias("label"), (left <= size).alias("ends"))
            .join(edges, ["back", "node", "label", "ends"]).where(fits(F.col("position") + F.length("label")))
            .select("back", "text", "position", F.length("label").alias("moved"), "node", "label", "ends"))
    return onward.union(edited.union(rest).select(
        "back", "text", (F.col("position") + F.col("moved")).alias("position"), F.concat("node", "label").alias("node"),
        F.lit(1).alias("edits"), F.col("ends").alias("found")))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs of different ``word`` values that one inserted, deleted or replaced letter tells apart.

    Words need four letters or more.  Every pair appears in both directions, once each.  States are stored after every level.
    """
    spark = words.sparkSession
    folder = new_run_dir(spark, "spelling_variants")
    both_ways(words).write.parquet(f"{folder}/words")
    ways = spark.read.parquet(f"{folder}/words")
    trie_edges(ways).write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    states, level = enter(ways), 0
    while level == 0 or not states.where("not found").isEmpty():
        step(states, edges).write.parquet(f"{folder}/states/level={level}")
        states = spark.read.parquet(f"{folder}/states/level={level}")
        level += 1
    found = spark.read.parquet(f"{folder}/states").where("found")
    one, other = (F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)) for c in ("text", "node"))
    pair = F.array(F.struct(one.alias("word"), other.alias("near")), F.struct(other.alias("word"), one.alias("near")))
    return found.select(F.inline(pair)).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of the links (word, form) leads in the end; links must not form circles.

    Every round doubles the number of links that are followed at once.
    """
    spark = forms.sparkSession
    folder, level = new_run_dir(spark, "spelling_roots"), 0
    found = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while level == 0 or not found.where("moved").isEmpty():
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        (found.join(onward, "root", "left")
         .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
         .write.parquet(f"{folder}/{level}"))
        found = spark.read.parquet(f"{folder}/{level}")
        level += 1
    return found.select("word", "root")


def group_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row for each frequent word of ``text``: (word, form, root, n, n_near, form_n).

    ``n`` counts the word in all texts, ``n_near`` the frequent words that are one letter away.
    ``form`` is the most frequent of these (the smallest of equals) if it is at least ``ratio`` times as
    frequent as the word, and ``root`` what the forms lead to in the end, or the word itself.  Null and empty
    texts have no words; a table without frequent words gives no rows.  Other columns are not read.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "spelling_counts")
    count_words(docs, min_letters, min_count).write.parquet(path)
    words = spark.read.parquet(path)
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = (near_words(words.select("word")).join(counts, "near")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    form = F.when(-F.col("best.order") >= ratio * F.col("n"), F.col("best"))
    path = new_run_dir(spark, "spelling_forms")
    (words.join(near, "word", "left")
     .select("word", form["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
             (-form["order"]).alias("form_n")).write.parquet(path))
    found = spark.read.parquet(path)
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
