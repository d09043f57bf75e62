"""Operational jobs: retention purge and the full run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import reports, scoring, versions
from cardwatch.plans.inputs import Layers
from cardwatch.plans.storage import refresh_clustered, refresh_partitioned
from cardwatch.session import new_run_dir
from cardwatch.sources.messages import RAW_MESSAGE_COLUMNS


def purge_raw(raw: DataFrame, as_of, retention: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Raw records kept by the retention rule: broker time at or after ``as_of - retention``."""
    cutoff = as_of - F.make_dt_interval(F.lit(retention.days), F.lit(0), F.lit(0),
                                        F.lit(retention.seconds))
    return raw.where(F.col("timestamp") >= cutoff)


def raw_retention_purge(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                        retention_days: int = 30) -> DataFrame:
    """Raw transaction records kept after purging those older than the retention period.

    ``as_of`` defaults to the newest broker time in the raw table, so the
    retention window ends at the latest record.  The kept rows are written as a
    new version of the raw table, which is returned.
    """
    layers = Layers(spark, root)
    raw = layers.raw_transactions.select(*RAW_MESSAGE_COLUMNS)
    if as_of is None:
        as_of_col = raw.select(F.max("timestamp")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    kept = purge_raw(raw, as_of_col, dt.timedelta(days=retention_days))
    path = f"{new_run_dir(spark, 'raw_retention_purge')}/raw_transactions"
    kept.write.parquet(path)
    return spark.read.parquet(path).select("key", "value", "topic", "partition", "offset", "timestamp")


def monitoring_run(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                   run_dir: str | None = None) -> DataFrame:
    """Run the whole flow in dependency order as triggered streaming runs, then refresh the reports.

    Order: customers, transactions and watchlist are landed and cleaned;
    alerts are raised (high-value against the fresh customer snapshot,
    watchlist by the stream-stream match); messages go to the outbox; the
    reports and scores are rebuilt.  Running again with the same ``run_dir``
    resumes from its checkpoints and processes only what is new.  Returns one row per stored table with
    its row count.
    """
    from cardwatch.streaming import jobs as sj
    from cardwatch.streaming import pipeline
    from cardwatch.streaming.runner import run_to_table

    run = sj.new_run(spark, "monitoring_run", run_dir)
    customers_path = sj.clean_customer_records(spark, root, run)
    txn_path = sj.land_and_clean_transactions(spark, root, run)
    wl_path = sj.land_and_clean_watchlist(spark, root, run)
    pipeline.high_value_alerts(spark, txn_path, customers_path, run.table("high_value_alerts"),
                               run.checkpoint("high_value_alerts"))
    matched = pipeline.watchlist_alert_stream(spark, txn_path, wl_path, customers_path)
    run_to_table(matched, run.table("watchlist_alerts"), run.checkpoint("watchlist_alerts"))
    outbox = run.table("outbox")
    pipeline.outbox_stream(spark, run.table("high_value_alerts"), "high_value", outbox,
                           run.checkpoint("outbox_high_value"))
    pipeline.outbox_stream(spark, run.table("watchlist_alerts"), "watchlist", outbox,
                           run.checkpoint("outbox_watchlist"))

    txns = spark.read.parquet(txn_path)
    customers = spark.read.parquet(customers_path)
    hv = spark.read.parquet(run.table("high_value_alerts")).drop("batch_id")
    wl = spark.read.parquet(run.table("watchlist_alerts"))
    as_of_col = F.lit(str(as_of)).cast("date") if as_of else None
    refresh_clustered(reports.customer_risk_profile(customers, txns, hv, wl, as_of_col),
                      run.table("customer_risk_profile"), "customer_id")
    refresh_partitioned(reports.daily_summary(txns, hv, wl), run.table("daily_transaction_summary"),
                        "transaction_date")
    refresh_partitioned(reports.category_trends(wl), run.table("fraud_trends_by_category"), "alert_date")
    merchants = Layers(spark, root).merchants
    flags = scoring.with_rule_flags(txns, versions.customers_current(customers), merchants)
    flags.select("*", *scoring.score_columns()).write.mode("overwrite").parquet(run.table("scored_transactions"))

    names = ["customers", "raw_transactions", "transactions", "raw_watchlist", "watchlist",
             "high_value_alerts", "watchlist_alerts", "outbox", "customer_risk_profile",
             "daily_transaction_summary", "fraud_trends_by_category", "scored_transactions"]
    counts = [(name, run.table(name), spark.read.parquet(run.table(name)).count()) for name in names]
    return spark.createDataFrame(counts, "table string, path string, rows bigint")
