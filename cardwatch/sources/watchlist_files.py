"""Watchlist landing folder: one JSON entry per file.

Each file is landed once as a row of 13 text columns.  Fields outside those
columns are kept in ``_rescued_data`` (a JSON object) instead of failing the
load or widening the table, and every row carries the path and modification
time of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.json_text import object_fields, one_object
from cardwatch.schemas import WATCHLIST_FIELDS

LANDED_WATCHLIST_COLUMNS = WATCHLIST_FIELDS + [
    "_rescued_data", "source_file_path", "source_file_modified_time", "ingestion_timestamp",
]


def text_struct_schema(fields: list[str]) -> str:
    return "struct<" + ", ".join(f"`{name}`: string" for name in fields) + ">"


def drops_from_folder(spark: SparkSession, path: str, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """List a landing folder as (file_path, modified_at, size_bytes, content) rows.

    Each file is read whole as text; the file metadata supplies the lineage.
    With ``streaming`` the folder is read as a file stream, each file once.
    """
    if streaming:
        reader = spark.readStream.format("text").option("wholetext", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.load(path)
    else:
        df = spark.read.format("text").option("wholetext", "true").load(path)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"),
    )


def rescued_fields(content: Column, known: list[str]) -> Column:
    """The object's fields outside ``known`` as a JSON object; NULL when there are none.

    Values keep their JSON types (parsed as VARIANT), so a numeric field is
    rescued as a number, not as text.
    """
    known_arr = F.array(*[F.lit(k) for k in known])
    extra = F.map_filter(object_fields(content), lambda k, v: ~F.array_contains(known_arr, k))
    return F.when(F.size(extra) > 0, F.to_json(extra))


def land_watchlist_files(drops: DataFrame, fields: list[str] | None = None,
                         ingestion_time: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Land each non-empty file as one row of text columns with rescued fields and lineage.

    A JSON string is kept as is; a JSON number becomes its decimal text; a
    missing field or JSON null is NULL.  Text that is not one JSON object
    gives NULL columns and no rescued data.  Nothing is trimmed or
    deduplicated: a file dropped twice lands twice.  ``keep`` names columns of
    the listing to keep beside these.
    """
    fields = list(fields or WATCHLIST_FIELDS)
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    parsed = one_object(F.col("content"), text_struct_schema(fields))
    return (drops
            .where(F.length("content") > 0)
            .select(parsed.alias("_entry"), "content", "file_path", "modified_at")
            .select(*[F.col("_entry").getField(name).alias(name) for name in fields],
                    rescued_fields(F.col("content"), fields).alias("_rescued_data"),
                    F.col("file_path").alias("source_file_path"),
                    F.col("modified_at").alias("source_file_modified_time"),
                    stamp.alias("ingestion_timestamp"), *keep))
