"""Repeated runs while data keeps arriving, with a stored record of what each of them changed.

The tables, checkpoints and the ledger itself lie in one run folder.  A run that fails before it is recorded is
simply resumed by the next one, whose entry then covers both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.plans.storage import is_stored
from cardwatch.streaming import jobs, pipeline
from cardwatch.streaming.jobs import RunPaths

RUN_TABLES = ("raw_transactions", "transactions", "raw_watchlist", "watchlist", "customers", "high_value_alerts")


def read_ledger(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The entries recorded so far; none before the first run."""
    return spark.read.schema(columns).parquet(path) if is_stored(spark, path) else spark.createDataFrame([], columns)


def record_run(spark: SparkSession, path: str, columns: str, run_number: int, changes: list[tuple]) -> None:
    """Append one entry (run_number, ...) for each table of a run."""
    entries = spark.createDataFrame([(run_number, *change) for change in changes], columns)
    entries.coalesce(1).write.mode("append").parquet(path)


def last_run(ledger: DataFrame) -> int:
    """Number of the latest recorded run; 0 before the first."""
    return ledger.agg(F.max("run_number")).first()[0] or 0


RUN_LEDGER = "run_number int, table_name string, rows_added bigint, total_rows bigint"


def triggered_run(spark: SparkSession, root: str, run_dir: str) -> DataFrame:
    """Land, clean and check for high-value alerts what is new in ``root`` since the last run, and record it.

    ``root`` holds the growing inputs, ``run_dir`` the tables of all runs.  New transactions meet the customers
    known by now; earlier ones are not judged again.  Returns the ledger: for each run and table
    the rows that the run appended and the rows that the table had after it.
    """
    run, ledger_path = jobs.new_run(spark, "triggered_run", run_dir), RunPaths(run_dir).table("run_ledger")
    customers = jobs.clean_customer_records(spark, root, run)
    txns = jobs.land_and_clean_transactions(spark, root, run)
    jobs.land_and_clean_watchlist(spark, root, run)
    pipeline.high_value_alerts(spark, txns, customers, run.table("high_value_alerts"), run.checkpoint("high_value_alerts"))

    ledger = read_ledger(spark, ledger_path, RUN_LEDGER)
    number = last_run(ledger)
    before = {r.table_name: r.total_rows for r in ledger.where(F.col("run_number") == number).collect()}
    # Counting rows of Parquet tables reads only the ends of their files.
    totals = {name: spark.read.parquet(run.table(name)).count() if is_stored(spark, run.table(name)) else 0 for name in RUN_TABLES}
    record_run(spark, ledger_path, RUN_LEDGER, number + 1,
               [(name, total - before.get(name, 0), total) for name, total in totals.items()])
    return read_ledger(spark, ledger_path, RUN_LEDGER)
