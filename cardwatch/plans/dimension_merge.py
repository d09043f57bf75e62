"""Current and history tables of customers and watchlist entries, merged as changes arrive.

Changes may come in any order and more than once.  Cleaned records are kept by key bucket.  A merge
stores the records that it hasn't met before, rebuilds the tables for their buckets only, and leaves all other buckets
as they are, so its cost follows the changes and not the size of the tables.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cardwatch.operators import versions
from cardwatch.plans.storage import is_stored, read_parts, write_parts
from cardwatch.schemas import WATCHLIST_FIELDS
from cardwatch.streaming.ledger import last_run, read_ledger, record_run


class Dimension(NamedTuple):
    """A change feed: its key, the columns that name a record, those that are kept, and the tables built from all records."""
    name: str
    key: str
    record: list[str]
    columns: list[str]
    tables: dict[str, Callable[[DataFrame], DataFrame]]


CUSTOMERS = Dimension("customers", "customer_id", ["customer_id", "bronze_update_timestamp"], versions.CURRENT_CUSTOMER_COLUMNS,
                      {"customers_current": versions.customers_current, "customer_history": versions.customer_history})
WATCHLIST = Dimension("watchlist", "watchlist_id", ["watchlist_id", "source_file_path", "source_file_modified_time"],
                      [*WATCHLIST_FIELDS, "source_file_path", "source_file_modified_time"],
                      {"watchlist_current": versions.watchlist_current, "watchlist_history": versions.watchlist_history})

MERGE_LEDGER = "run_number int, table_name string, rows_added bigint, rows_removed bigint, total_rows bigint"


def changed_rows(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Numbers of rows that only ``after`` has and that only ``before`` has, counting copies."""
    both = after.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    net = both.groupBy(*after.columns).agg(F.sum("_n").alias("_n"))
    return tuple(net.agg(*(F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)) for n in (F.col("_n"), -F.col("_n")))).first())


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One of the merged tables under ``base`` as it is now."""
    return read_parts(spark, f"{base}/{name}", "bucket").drop("bucket")


def merge(spark: SparkSession, feed: Dimension, arrived: DataFrame, base: str, run: int, buckets: int = 64) -> list[tuple]:
    """Merge cleaned records into the stored tables under ``base``; returns (table, rows added, rows removed, total rows).

    ``buckets`` must stay the same for all runs over the same tables.
    """
    path, bucket = f"{base}/{feed.name}_records", F.pmod(F.hash(feed.key), F.lit(buckets))
    new = arrived.select(*feed.columns, bucket.alias("bucket")).dropDuplicates(["bucket", *feed.record])
    with_places = StructType([*new.drop("bucket").schema, StructField("run", IntegerType()), StructField("bucket", IntegerType())])
    if is_stored(spark, path):
        known = spark.read.schema(with_places).parquet(path).where(F.col("run") < run)
        new = new.join(known.select("bucket", *feed.record), ["bucket", *feed.record], "left_anti")
    write_parts(new, path, run, "bucket")
    records = spark.read.schema(with_places).parquet(path)
    touched = [r.bucket for r in records.where(F.col("run") == run).select("bucket").distinct().collect()]

    changes = []
    for name, build in feed.tables.items():
        path, added, removed = f"{base}/{name}", 0, 0
        if touched:
            before = read_parts(spark, path, "bucket", touched, before=run).drop("bucket") if is_stored(spark, path) else None
            built = build(records.where(F.col("bucket").isin(touched)).select(*feed.columns))
            write_parts(built.withColumn("bucket", bucket), path, run, "bucket")
            after = read_parts(spark, path, "bucket", touched).drop("bucket")
            added, removed = changed_rows(after.limit(0) if before is None else before, after)
        total = read_parts(spark, path, "bucket").count() if is_stored(spark, path) else 0
        changes.append((name, added, removed, total))
    return changes


def merge_dimensions(spark: SparkSession, customers: DataFrame, watchlist: DataFrame, base: str) -> DataFrame:
    """Merge newly arrived cleaned customers and watchlist entries into the four tables under ``base``.

    Returns the ledger of all merges: for each run and table the rows that it has only since the run, those that it had
    only before, and all rows after it.  A changed row, such as a version that gets an end, counts in both.
    """
    path = f"{base}/merge_ledger"
    run = last_run(read_ledger(spark, path, MERGE_LEDGER)) + 1
    changes = merge(spark, CUSTOMERS, customers, base, run) + merge(spark, WATCHLIST, watchlist, base, run)
    record_run(spark, path, MERGE_LEDGER, run, changes)
    return read_ledger(spark, path, MERGE_LEDGER)
