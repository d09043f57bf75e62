"""Access to stored tables by name.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Readers return lazy DataFrames, so
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import pin_utc

RAW_TABLES = ("card_messages", "cardholders", "merchants", "watchlist_sheet", "watchlist_drops")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table as a batch DataFrame."""
    pin_utc(spark)
    return spark.read.parquet(table_path(root, name))


def card_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records read from the transaction topic: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, root, "card_messages")


def cardholders(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer records from the change feed, one row per version."""
    return read_table(spark, root, "cardholders")


def merchants(spark: SparkSession, root: str) -> DataFrame:
    """The merchant list with risk level and blacklist flag."""
    return read_table(spark, root, "merchants")


def watchlist_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The watchlist source sheet, one row per entry, all text."""
    return read_table(spark, root, "watchlist_sheet")


def watchlist_drops(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the watchlist landing folder: path, modification time, size and file text."""
    return read_table(spark, root, "watchlist_drops")
