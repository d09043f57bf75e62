"""Incremental export of the watchlist sheet into the landing folder.

Exported files carry ids of the form ``WL`` + digits (either case).  The
largest numeric id already landed is the high-water mark; an export writes
only sheet entries above it, one JSON file per entry, so rerunning after the
files have landed exports nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.json_text import one_object
from cardwatch.schemas import WATCHLIST_FIELDS

ID_PATTERN = r"^[Ww][Ll][0-9]+$"


def id_number(watchlist_id: Column) -> Column:
    """Numeric part of a ``WL``/``wl`` id; NULL for other ids."""
    return F.when(watchlist_id.rlike(ID_PATTERN),
                  F.substring(watchlist_id, 3, 1 << 20).try_cast("bigint"))


def high_water_mark(drops: DataFrame) -> DataFrame:
    """One row: high_water_mark, latest_watchlist_id, files_scanned, files_used.

    A file counts when its text is one JSON object whose ``watchlist_id`` is
    a JSON string of the id form; unreadable files and other ids are skipped.
    """
    entry = one_object(F.col("content"), "struct<watchlist_id: variant>")
    raw_id = entry.getField("watchlist_id")
    text_id = F.when(F.schema_of_variant(raw_id) == "STRING", F.variant_get(raw_id, "$", "string"))
    ids = drops.select(text_id.alias("wid")).withColumn("n", id_number(F.col("wid")))
    best = F.min(F.when(F.col("n").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("wid").alias("wid"))))
    return ids.agg(
        F.max("n").alias("high_water_mark"),
        best.getField("wid").alias("latest_watchlist_id"),
        F.count(F.lit(1)).alias("files_scanned"),
        F.count("n").alias("files_used"),
    )


def entries_to_export(sheet: DataFrame, mark: Column) -> DataFrame:
    """Sheet entries above ``mark`` (all id-form entries when it is NULL) as (watchlist_id, content)."""
    n = id_number(F.col("watchlist_id"))
    keep = n.isNotNull() & (mark.isNull() | (n > mark))
    content = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in WATCHLIST_FIELDS]),
                        {"ignoreNullFields": "false"})
    return sheet.where(keep).select("watchlist_id", content.alias("content"))


def export_new_entries(sheet: DataFrame, drops: DataFrame) -> DataFrame:
    """Entries not yet landed, resuming after the landing folder's high-water mark.

    The mark is a one-row aggregate used as a scalar subquery.
    """
    mark = high_water_mark(drops).select("high_water_mark").scalar()
    return entries_to_export(sheet, mark)


def write_export(entries: DataFrame, landing_dir: str) -> None:
    """Append one JSON file per entry under ``landing_dir``; existing files are never touched."""
    (entries.repartition("watchlist_id")
     .write.mode("append").partitionBy("watchlist_id").text(landing_dir))
