"""Deduplication and versioned views of the change feeds.

* ``first_per_key`` keeps one row per key by an ordering.  It is written as a
  ``row_number() == 1`` filter, which Spark plans with a partial
  WindowGroupLimit before the shuffle: every map task already keeps one row
  per key, so even a key holding a third of all rows ships one row per task.
* Current tables (customers, watchlist entries) keep the newest version per
  key; the result does not depend on arrival order or grouping, so the same
  function serves an incremental merge (current table union new rows).
* History tables give each version a validity interval ``[valid_from,
  valid_to)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.schemas import PAYLOAD_COLUMNS, WATCHLIST_FIELDS


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def deduplicate_transactions(txns_with_record: DataFrame) -> DataFrame:
    """One transaction per id: the record delivered first (broker time, then partition, offset)."""
    kept = first_per_key(txns_with_record, ["transaction_id"],
                         [F.col("broker_timestamp").asc(), F.col("partition").asc(),
                          F.col("offset").asc()])
    return kept.select(*PAYLOAD_COLUMNS, "partition", "offset")


CURRENT_CUSTOMER_COLUMNS = [
    "customer_id", "card_number", "card_type", "first_name", "last_name", "email", "age", "gender",
    "city", "country", "state", "account_open_date", "annual_income", "transaction_limit",
    "risk_score", "customer_segment", "preferred_spending_min", "preferred_spending_max",
    "preferred_city", "preferred_country", "trusted_device_id", "bronze_update_timestamp",
]


def customers_current(clean_customers: DataFrame) -> DataFrame:
    """The newest cleaned version of each customer (rows equal in id and time are copies)."""
    return first_per_key(clean_customers.select(*CURRENT_CUSTOMER_COLUMNS), ["customer_id"],
                         [F.col("bronze_update_timestamp").desc()])


def merge_customers(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new cleaned records into a current table: a record wins only when newer."""
    cols = CURRENT_CUSTOMER_COLUMNS
    return customers_current(current.select(*cols).unionByName(updates.select(*cols)))


CUSTOMER_HISTORY_COLUMNS = [
    "customer_id", "card_number", "first_name", "last_name", "email", "age", "city", "country",
    "transaction_limit", "risk_score", "customer_segment", "trusted_device_id",
]


def customer_history(clean_customers: DataFrame) -> DataFrame:
    """Every version of each customer with ``valid_from``, ``valid_to`` and ``is_current``."""
    versions = first_per_key(
        clean_customers.select(*CUSTOMER_HISTORY_COLUMNS, "bronze_update_timestamp"),
        ["customer_id", "bronze_update_timestamp"], [F.lit(1)])
    w = Window.partitionBy("customer_id").orderBy("bronze_update_timestamp")
    valid_to = F.lead("bronze_update_timestamp").over(w)
    return versions.select(
        *CUSTOMER_HISTORY_COLUMNS,
        F.col("bronze_update_timestamp").alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


CURRENT_WATCHLIST_COLUMNS = WATCHLIST_FIELDS + ["source_file_path", "source_file_modified_time"]


def watchlist_current(clean_watchlist: DataFrame) -> DataFrame:
    """The latest landed version of each entry (newest file; larger path on ties)."""
    return first_per_key(clean_watchlist.select(*CURRENT_WATCHLIST_COLUMNS), ["watchlist_id"],
                         [F.col("source_file_modified_time").desc(),
                          F.col("source_file_path").desc()])


def watchlist_history(clean_watchlist: DataFrame) -> DataFrame:
    """Distinct versions of each entry with validity intervals.

    Rows of one id are ordered by file time, then path; a row starts a new
    version when any entry column differs from the previous row (NULLs equal),
    so re-dropped identical files add nothing.
    """
    entry_cols = [c for c in WATCHLIST_FIELDS if c != "watchlist_id"]
    w = Window.partitionBy("watchlist_id").orderBy("source_file_modified_time", "source_file_path")
    first = F.lag(F.lit(1)).over(w).isNull()
    changed = F.lit(False)
    for c in entry_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    marked = clean_watchlist.select(*WATCHLIST_FIELDS, "source_file_modified_time",
                                    "source_file_path").withColumn("_new", first | changed)
    versions = marked.where("_new")
    valid_to = F.lead("source_file_modified_time").over(w)
    return versions.select(
        *WATCHLIST_FIELDS,
        F.col("source_file_modified_time").alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
