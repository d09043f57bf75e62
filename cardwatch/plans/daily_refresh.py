"""The stored daily summary, refreshed only for days that new rows fall on.

New transactions and alerts are filed by day as they come.  A refresh reads the touched days, old rows and new, and
stores their summaries; all other days are neither read nor written.  Checkpoints tell what has
been filed, and a ledger of refreshes tells what has been summarised, so a refresh with nothing new changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from cardwatch.functions.temporal import event_date
from cardwatch.operators.reports import DAILY_SUMMARY_COLUMNS, daily_summary
from cardwatch.plans.storage import is_stored, read_parts, write_parts
from cardwatch.streaming.ledger import last_run, read_ledger, record_run
from cardwatch.streaming.runner import run_foreach_batch, table_stream

INPUTS = ("transactions", "high_value_alerts", "watchlist_alerts")
REFRESHES = "run_number int, table_name string, last_batch int"


def file_by_day(spark: SparkSession, source: str, path: str, checkpoint: str) -> DataFrame:
    """File the new rows of a growing table under their ``batch`` and ``day``, and return all rows filed so far."""
    rows = table_stream(spark, source)

    def file(batch: DataFrame, batch_id: int) -> None:
        by_day = batch.withColumn("day", event_date(F.col("transaction_timestamp"))).hint("rebalance", "day")
        by_day.write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch_id}")

    run_foreach_batch(rows, file, checkpoint)
    places = [StructField("batch", IntegerType()), StructField("day", DateType())]
    schema = StructType([f for f in rows.schema if f.name not in ("batch", "day")] + places)
    return spark.read.schema(schema).parquet(path) if is_stored(spark, path) else spark.createDataFrame([], schema)


def filed_places(filed: DataFrame) -> list[tuple]:
    """(batch, day) of all rows filed so far.  There are few, and only the names of folders tell them."""
    return [(r.batch, r.day) for r in filed.select("batch", "day").distinct().collect()]


def summarise_days(filed: list[DataFrame], days: set) -> DataFrame:
    """The daily summary of some days, over all their rows."""
    return daily_summary(*(rows.where(F.col("day").isin(sorted(days))) for rows in filed))


def refresh_daily_summary(spark: SparkSession, sources: dict[str, str], base: str) -> DataFrame:
    """Bring the daily summary under ``base`` up to date with the growing tables in ``sources``, and return it.

    ``sources`` maps ``transactions``, ``high_value_alerts`` and ``watchlist_alerts`` to their folders.
    """
    ledger = read_ledger(spark, f"{base}/refreshes", REFRESHES)
    run = last_run(ledger)
    done = {r.table_name: r.last_batch for r in ledger.where(F.col("run_number") == run).collect()}
    filed = {name: file_by_day(spark, sources[name], f"{base}/{name}", f"{base}/checkpoints/{name}") for name in INPUTS}
    places = {name: filed_places(rows) for name, rows in filed.items()}
    touched = {day for name, own in places.items() for batch, day in own if batch > done.get(name, -1) and day}
    if touched:
        write_parts(summarise_days([*filed.values()], touched), f"{base}/daily_summary", run + 1, "transaction_date")
        record_run(spark, f"{base}/refreshes", REFRESHES, run + 1,
                   [(name, max((batch for batch, _ in own), default=-1)) for name, own in places.items()])
    return read_parts(spark, f"{base}/daily_summary", "transaction_date").select(*DAILY_SUMMARY_COLUMNS).orderBy("transaction_date")
