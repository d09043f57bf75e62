"""Exact similarity join of texts on their sets of word n-grams.

The n-grams of all sets have one global order, cut into fragments that tasks handle
apart (vertical partitioning).  A fragment tells which of its n-grams several sets
hold; a set can only have a partner if enough of its n-grams are such.  Candidates
share one of their rarest n-grams.  Their overlaps are counted in each part of the order
separately and summed per pair.

Groups of similar sets are not expanded into all pairs.  First each set is compared with
the most typical one that shares a rare n-gram.  Then only sets that are still in
different components are compared, so every link between components is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .batches import slices, with_text_columns
from .components import connected_components
from .words import U, mix, ngram_hashes, split_words

N = 5
PERCENT = 80
#: Parts of the global order in which a pair's overlap is counted.
PARTS = 2
#: Finer parts, in which a set's n-grams are only numbered: the smaller numbers of two sets bound their overlap.
SLOTS = 32


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams; fewer words than n are one."""
    words = split_words(texts)
    grams, out = ngram_hashes(words.hashes, n), []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        out.append(np.unique(grams[a:b - n + 1]) if b - a >= n else ngram_hashes(words.hashes[a:b], b - a) if b > a else grams[:0])
    return out


def set_id(grams: np.ndarray) -> int | None:
    """Equal sets have equal ids; an empty one has none."""
    return int(mix(mix(grams).sum(dtype=U, keepdims=True) + U(len(grams))).view(np.int64)[0]) if len(grams) else None


def with_set_ids(docs: DataFrame, n: int = N) -> DataFrame:
    """Add ``n_shingles`` and ``set_id``."""
    def work(texts: pa.Array) -> list[list]:
        sets = shingle_sets(texts, n)
        return [[*map(len, sets)], [*map(set_id, sets)]]
    return with_text_columns(docs, StructType([StructField("n_shingles", LongType()), StructField("set_id", LongType())]), lambda: work)


def cut_sets(docs: DataFrame, n: int, fragments: int) -> DataFrame:
    """The sets' n-grams by fragment, packed: ids of sets, how many n-grams each has there, and these.

    A set that a task has met before is left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                ids, sets = [], []
                for grams in shingle_sets(part.column(0), n):
                    if (i := set_id(grams)) is not None and i not in met:
                        met.add(i)
                        ids.append(i)
                        sets.append(grams)
                if not ids:
                    continue
                grams = np.concatenate(sets)
                owner = np.repeat(np.arange(len(ids), dtype=np.int32), [*map(len, sets)])
                fragment = ((grams >> U(32)) % U(fragments)).astype(np.uint16 if fragments < 1 << 16 else np.uint32)
                order = np.argsort(fragment, kind="stable")
                yield packed(fragment[order], np.array(ids)[owner[order]], grams[order].astype(np.uint32))

    return docs.select("text").mapInArrow(run, "fragment int, ids binary, sizes binary, grams binary")


def packed(key: np.ndarray, ids: np.ndarray, grams: np.ndarray, *more: np.ndarray) -> pa.RecordBatch:
    """A row for each key: the runs of equal ids, their sizes, and the values; all sorted by key and id's run."""
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    rows = []
    for a, b in zip(first.tolist(), np.append(first[1:], len(key)).tolist()):
        run = np.flatnonzero(np.diff(ids[a:b], prepend=~ids[a:a + 1]))
        sizes = np.diff(run, append=b - a).astype(np.uint32)
        rows.append((int(key[a]), ids[a:b][run].tobytes(), sizes.tobytes(), *(x[a:b].tobytes() for x in (grams, *more))))
    types = [pa.int32(), *[pa.binary()] * (3 + len(more))]
    names = ["fragment", "ids", "sizes", "grams", "counts"] if not more else ["bucket", "ids", "sizes", "grams", "counts"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names[:len(types)])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def shared_grams(cut: DataFrame, buckets: int) -> DataFrame:
    """The n-grams that at least two sets hold, and how many do, repacked by bucket of set ids."""
    def one(table: pa.Table) -> pa.Table:
        fragment = table["fragment"][0].as_py()
        ids, sizes = unpacked(table["ids"], np.int64), unpacked(table["sizes"], np.uint32).astype(np.int64)
        first = np.zeros(len(ids), bool)
        first[np.unique(ids, return_index=True)[1]] = True  # tasks may have met the same set
        grams = unpacked(table["grams"], np.uint32)[np.repeat(first, sizes)]
        owner = np.repeat(ids[first], sizes[first])
        order = np.argsort(grams, kind="stable")
        run = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]))
        held = np.empty(len(grams), np.int64)
        held[order] = np.repeat(size := np.diff(run, append=len(grams)), size)
        keep = held > 1
        owner, grams, held = owner[keep], grams[keep], held[keep]
        bucket = (owner % buckets).astype(np.int32)
        order = np.lexsort((owner, bucket))
        if not len(order):
            return pa.table({"fragment": pa.array([], pa.int32()), "bucket": pa.array([], pa.int32()),
                             **{k: pa.array([], pa.binary()) for k in ("ids", "sizes", "grams", "counts")}})
        out = packed(bucket[order], owner[order], grams[order], np.minimum(held[order], 65535).astype(np.uint16))
        return pa.Table.from_batches([out]).add_column(0, "fragment", pa.array([fragment] * out.num_rows, pa.int32()))

    return cut.groupBy("fragment").applyInArrow(
        one, "fragment int, bucket int, ids binary, sizes binary, grams binary, counts binary")


def possible_sets(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sets with at least ``percent`` of their n-grams in other sets too, and these from rare to common."""
    def one(known: pa.Table, table: pa.Table) -> pa.Table:
        ids, sizes = unpacked(table["ids"], np.int64), unpacked(table["sizes"], np.uint32).astype(np.int64)
        fragment = np.repeat(table["fragment"].to_numpy(), [len(x) // 8 for x in table["ids"].to_pylist()]).astype(np.int64)
        grams = unpacked(table["grams"], np.uint32).astype(np.int64) | np.repeat(fragment << 32, sizes)
        counts = unpacked(table["counts"], np.uint16)
        own, total = known["set_id"].to_numpy(), known["n_shingles"].to_numpy()
        order = np.argsort(own)
        own, total = own[order], total[order]
        place = np.repeat(np.searchsorted(own, ids), sizes)
        enough = np.bincount(place, minlength=len(own)) * 100 >= percent * total
        keep = np.flatnonzero(enough[place]) if len(place) else place
        keep = keep[np.lexsort((grams[keep], counts[keep], place[keep]))]
        size = np.bincount(place[keep], minlength=len(own))[enough] if len(keep) else np.zeros(int(enough.sum()), np.int64)
        ends = np.concatenate([[0], np.cumsum(size)])
        slots = np.bincount(place[keep] * SLOTS + grams[keep] % SLOTS, minlength=len(own) * SLOTS).reshape(-1, SLOTS)[enough]
        return pa.table({"set_id": own[enough], "n": total[enough], "shared": size.astype(np.int64),
                         "slots": pa.ListArray.from_arrays(pa.array(np.arange(len(slots) + 1) * SLOTS, pa.int32()),
                                                           pa.array(slots.ravel(), pa.int32())),
                         "grams": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams[keep], pa.int64()))})

    return (sets.groupBy("bucket").cogroup(shared.groupBy("bucket"))
            .applyInArrow(one, "set_id long, n long, shared long, slots array<int>, grams array<long>").where("shared > 0"))


def reaches(overlap: Column, n_both: Column, percent: int) -> Column:
    """Whether sets of ``n_both`` n-grams together, ``overlap`` of them in both, are similar enough."""
    return overlap * (100 + percent) >= n_both * percent


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """How many n-grams the sets of each pair (a, b) share, by partial overlaps that are summed."""
    parts = sets.select("set_id", "n", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.filter("grams", lambda g: g % PARTS == i))).alias("part", "own"))
    left = parts.select(F.col("set_id").alias("a"), "part", F.col("n").alias("n_a"), F.col("own").alias("own_a"))
    right = parts.select(F.col("set_id").alias("b"), "part", F.col("n").alias("n_b"), F.col("own").alias("own_b"))
    return (pairs.select("a", "b").join(left, "a").join(right, ["b", "part"])
            .groupBy("a", "b", "n_a", "n_b").agg(F.sum(F.size(F.array_intersect("own_a", "own_b"))).alias("overlap")))


def similar(overlap: DataFrame, percent: int) -> DataFrame:
    return overlap.where(reaches(F.col("overlap"), F.col("n_a") + F.col("n_b"), percent)).select("a", "b")


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, root) of the sets that are similar to others."""
    rare = F.col("shared") - F.ceil(F.col("n") * percent / 100) + 1
    found = sets.select("set_id", "n", "shared", F.explode(F.slice("grams", F.lit(1), rare.cast("int"))).alias("gram"))
    typical = F.struct(F.col("n") - F.col("shared"), "set_id")  # the fewest n-grams of its own
    groups = (found.groupBy("gram").agg(F.count("*").alias("size"), F.min("n").alias("least"),
                                        F.min_by(F.struct("set_id", "n", "shared"), typical).alias("first"))
              .where("size > 1"))
    # A set that is too unlike even the smallest of its group has no partner there.
    found = (found.join(groups, "gram").where(reaches(F.col("shared"), F.col("n") + F.col("least"), percent)))
    may = lambda x, y: reaches(F.least(f"{x}.shared", f"{y}.shared"), F.col(f"{x}.n") + F.col(f"{y}.n"), percent)
    ordered = lambda x, y: (F.least(f"{x}.set_id", f"{y}.set_id").alias("a"), F.greatest(f"{x}.set_id", f"{y}.set_id").alias("b"))
    near = (found.alias("x").where((F.col("set_id") != F.col("first.set_id")) & may("x", "first"))
            .select(*ordered("x", "first")).distinct())
    near = overlaps(near, sets).checkpoint()
    links = similar(near, percent)
    roots = connected_components(links)

    found = (found.select("gram", "set_id").join(roots, F.col("set_id") == F.col("node"), "left")
             .select("gram", "set_id", F.coalesce("root", "set_id").alias("root")))
    mixed = (found.groupBy("gram", "root").agg(F.count("*").alias("size"))
             .groupBy("gram").agg(F.count("*").alias("roots"), F.max_by("root", F.struct("size", "root")).alias("main"))
             .where("roots > 1").select("gram", "main"))
    found = found.join(mixed, "gram").join(sets.select("set_id", "n", "shared", "slots"), "set_id").checkpoint()
    most = F.aggregate(F.zip_with("x.slots", "y.slots", lambda x, y: F.least(x, y)), F.lit(0), lambda n, x: n + x)
    rest = (found.where("root <> main").alias("x").join(found.alias("y"), (F.col("x.gram") == F.col("y.gram"))
            & (F.col("x.root") != F.col("y.root"))
            & ((F.col("y.root") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id")))
            & may("x", "y") & reaches(most, F.col("x.n") + F.col("y.n"), percent))
            .select(*ordered("x", "y")).distinct().join(near, ["a", "b"], "left_anti"))
    more = similar(overlaps(rest, sets), percent).checkpoint()
    return roots if more.isEmpty() else connected_components(links.union(more))


def similar_documents(docs: DataFrame, n: int = N, percent: int = PERCENT, fragments: int | None = None) -> DataFrame:
    """For each row of ``docs``: doc_id, n_shingles and component_id.

    Two documents are linked when the Jaccard similarity of their sets of n-grams (of
    white-space separated words, without regard to the case of A-Z) is at least
    ``percent`` / 100.  component_id is the smallest doc_id that links reach.
    Texts without words, and null ones, are linked with nothing.  Rows without an id take part and
    count for no component's smallest id.  n-grams are compared by 64-bit hashes for whole
    sets and by 32 bits and the fragment within pairs.
    """
    spark = docs.sparkSession
    fragments = fragments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    ids = with_set_ids(docs, n).drop("text").checkpoint()
    sets = (ids.where("set_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles")))
    bucket = F.pmod("set_id", F.lit(fragments)).cast("int")
    possible = possible_sets(shared_grams(cut_sets(docs, n, fragments), fragments),
                             sets.select(bucket.alias("bucket"), "set_id", "n_shingles"), percent).checkpoint()
    roots = linked_sets(possible, percent)
    linked = roots.join(sets, F.col("node") == F.col("set_id")).select("set_id", "root", "first")
    lowest = linked.groupBy("root").agg(F.min("first").alias("component"))
    component = linked.join(lowest, "root").select("set_id", "component")
    component = (sets.select("set_id", "first").join(component, "set_id", "left")
                 .select("set_id", F.coalesce("component", "first").alias("component")))
    return (ids.join(component, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
