"""Triggered streaming runs over a raw table folder.

Each job lands the raw inputs as streams, runs its stage to the end of the
available input and returns the stored result.  Tables and checkpoints lie in
``run_dir``, by default a fresh folder under ``spark.checkpoint.dir``.  A later run
with the same ``run_dir`` resumes there and handles only what is new.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import notify
from cardwatch.operators.alerts import missed_alerts, watchlist_alerts
from cardwatch.plans.storage import is_stored
from cardwatch.schemas import HIGH_VALUE_ALERT_COLUMNS, PAYLOAD_COLUMNS, WATCHLIST_ALERT_COLUMNS
from cardwatch.session import new_run_dir, pin_utc
from cardwatch.sources.messages import RAW_MESSAGE_COLUMNS
from cardwatch.sources.tables import table_path
from cardwatch.streaming import pipeline
from cardwatch.streaming.runner import run_to_table


@dataclass
class RunPaths:
    """Tables and checkpoints of one monitoring run."""
    base: str

    def table(self, name: str) -> str:
        return f"{self.base}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/checkpoints/{name}"


def new_run(spark: SparkSession, purpose: str, run_dir: str | None = None) -> RunPaths:
    pin_utc(spark)
    return RunPaths(run_dir or new_run_dir(spark, purpose))


def land_and_clean_transactions(spark: SparkSession, root: str, run: RunPaths) -> str:
    pipeline.ingest_messages(spark, table_path(root, "card_messages"), run.table("raw_transactions"),
                             run.checkpoint("raw_transactions"))
    pipeline.clean_transactions(spark, run.table("raw_transactions"), run.table("transactions"),
                                run.checkpoint("transactions"), run.table("quality_counts"))
    return run.table("transactions")


def land_and_clean_watchlist(spark: SparkSession, root: str, run: RunPaths) -> str:
    pipeline.ingest_watchlist(spark, table_path(root, "watchlist_drops"), run.table("raw_watchlist"),
                              run.checkpoint("raw_watchlist"))
    pipeline.clean_watchlist(spark, run.table("raw_watchlist"), run.table("watchlist"),
                             run.checkpoint("watchlist"), run.table("quality_counts"))
    return run.table("watchlist")


def clean_customer_records(spark: SparkSession, root: str, run: RunPaths) -> str:
    pipeline.clean_customers(spark, table_path(root, "cardholders"), run.table("customers"),
                             run.checkpoint("customers"), run.table("quality_counts"))
    return run.table("customers")


def ingest_transaction_messages(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Land every topic record once as text; returns the raw transactions table."""
    run = new_run(spark, "ingest_transaction_messages", run_dir)
    pipeline.ingest_messages(spark, table_path(root, "card_messages"), run.table("raw_transactions"),
                             run.checkpoint("raw_transactions"))
    return spark.read.parquet(run.table("raw_transactions")).select(*RAW_MESSAGE_COLUMNS)


def stream_high_value_alerts(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """High-value alerts raised micro-batch by micro-batch against a fresh customer snapshot."""
    run = new_run(spark, "stream_high_value_alerts", run_dir)
    customers = clean_customer_records(spark, root, run)
    txns = land_and_clean_transactions(spark, root, run)
    pipeline.high_value_alerts(spark, txns, customers, run.table("high_value_alerts"),
                               run.checkpoint("high_value_alerts"))
    return spark.read.parquet(run.table("high_value_alerts")).select(*HIGH_VALUE_ALERT_COLUMNS)


MATCH_PROGRESS = ("batch_id bigint, input_rows bigint, late_rows bigint, state_rows bigint, "
                  "watermark string")


def match_watchlist(spark: SparkSession, root: str, run: RunPaths, time_bound: str | None = None) -> None:
    """Match what is new in ``root`` against the watchlist stream; stores the alerts and the progress of every micro-batch."""
    customers = clean_customer_records(spark, root, run)
    txns = land_and_clean_transactions(spark, root, run)
    entries = land_and_clean_watchlist(spark, root, run)

    def store(batches: list) -> None:
        rows = [(p.batchId, p.numInputRows, sum(s.numRowsDroppedByWatermark for s in p.stateOperators),
                 sum(s.numRowsTotal for s in p.stateOperators), p.eventTime.get("watermark")) for p in batches]
        spark.createDataFrame(rows, MATCH_PROGRESS).coalesce(1).write.mode("append").parquet(run.table("watchlist_progress"))

    run_to_table(pipeline.watchlist_alert_stream(spark, txns, entries, customers, time_bound=time_bound),
                 run.table("watchlist_alerts"), run.checkpoint("watchlist_alerts"), on_progress=store)


def stored_watchlist_alerts(spark: SparkSession, run: RunPaths) -> DataFrame:
    """All alerts of a run: those that the stream raised and those that backfills added."""
    stored = spark.read.parquet(run.table("watchlist_alerts")).select(*WATCHLIST_ALERT_COLUMNS)
    added = run.table("watchlist_alerts_added")
    return stored.union(spark.read.parquet(added).select(*WATCHLIST_ALERT_COLUMNS)) if is_stored(spark, added) else stored


def stream_watchlist_alerts(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Watchlist alerts from the stream-stream match under 10-minute watermarks."""
    run = new_run(spark, "stream_watchlist_alerts", run_dir)
    match_watchlist(spark, root, run)
    return spark.read.parquet(run.table("watchlist_alerts")).select(*WATCHLIST_ALERT_COLUMNS)


def watchlist_late_rows(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Rows that the streaming watchlist match dropped as late, by micro-batch, as the stream counted them.

    Covers all runs in ``run_dir``, with the rows that each micro-batch read and those kept in the join state after it.
    """
    run = new_run(spark, "watchlist_late_rows", run_dir)
    match_watchlist(spark, root, run)
    return spark.read.parquet(run.table("watchlist_progress")).orderBy("batch_id")


def backfill_watchlist_alerts(spark: SparkSession, run_dir: str) -> DataFrame:
    """Add the alerts that the streaming match missed, because a row came too late for its watermarks, and return them.

    All stored transactions and entries of the run are matched again in batch.  A second backfill adds nothing.
    """
    run = new_run(spark, "watchlist_alerts", run_dir)
    txns, entries, customers = (spark.read.parquet(run.table(name)) for name in ("transactions", "watchlist", "customers"))
    missed = missed_alerts(watchlist_alerts(txns, entries, customers), stored_watchlist_alerts(spark, run))
    path = f"{run.table('watchlist_alerts_added')}/backfill={uuid.uuid4().hex}"
    missed.write.parquet(path)
    return spark.read.schema(missed.schema).parquet(path)


def stream_deduplicated_transactions(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Cleaned transactions with redelivered ids dropped within the watermark."""
    run = new_run(spark, "stream_deduplicated_transactions", run_dir)
    txns = land_and_clean_transactions(spark, root, run)
    run_to_table(pipeline.dedup_stream(spark, txns), run.table("deduplicated"),
                 run.checkpoint("deduplicated"))
    return spark.read.parquet(run.table("deduplicated")).select(*PAYLOAD_COLUMNS, "partition", "offset")


def stream_transaction_scores(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Transactions scored by the stateful streaming scorer."""
    run = new_run(spark, "stream_transaction_scores", run_dir)
    customers = clean_customer_records(spark, root, run)
    txns = land_and_clean_transactions(spark, root, run)
    merchants = spark.read.parquet(table_path(root, "merchants"))
    pipeline.score_transactions(spark, txns, customers, merchants, run.table("scores"), run.table("score_state"), run.checkpoint("scores"))
    return spark.read.parquet(run.table("scores")).select(*PAYLOAD_COLUMNS, "fraud_score", "fraud_reason")


def stream_quality_metrics(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Rows that failed each quality rule of the three cleaned streams, summed over all micro-batches of the run."""
    run = new_run(spark, "stream_quality_metrics", run_dir)
    clean_customer_records(spark, root, run)
    land_and_clean_transactions(spark, root, run)
    land_and_clean_watchlist(spark, root, run)
    return spark.read.parquet(run.table("quality_counts")).groupBy("table_name", "rule", "action").agg(
        F.sum("checked_rows").alias("checked_rows"), F.sum("failed_rows").alias("failed_rows"))


def _alert_tables(spark: SparkSession, root: str, run: RunPaths) -> tuple[str, str]:
    from cardwatch.plans import alert_jobs
    hv, wl = run.table("high_value_alerts"), run.table("watchlist_alerts")
    alert_jobs.high_value_alerts(spark, root).write.mode("append").parquet(hv)
    alert_jobs.watchlist_alerts(spark, root).write.mode("append").parquet(wl)
    return hv, wl


def build_outbox(spark: SparkSession, root: str, run: RunPaths) -> str:
    hv, wl = _alert_tables(spark, root, run)
    outbox = run.table("outbox")
    pipeline.outbox_stream(spark, hv, "high_value", outbox, run.checkpoint("outbox_high_value"))
    pipeline.outbox_stream(spark, wl, "watchlist", outbox, run.checkpoint("outbox_watchlist"))
    return outbox


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    return spark.read.parquet(outbox).select("message_id", "kind", "recipient", "subject", "body",
                                             F.col("batch_id").cast("bigint").alias("batch_id"))


def notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Rendered messages of both alert streams, one outbox partition per stream and batch."""
    run = new_run(spark, "notification_outbox")
    return read_outbox(spark, build_outbox(spark, root, run))


def notification_delivery_report(spark: SparkSession, root: str, send=None) -> DataFrame:
    """Send the outbox through ``send`` (default: an address check that sends nothing) and report outcomes."""
    run = new_run(spark, "notification_delivery_report")
    outbox = read_outbox(spark, build_outbox(spark, root, run))
    outcomes = notify.delivery_outcomes(outbox, send or notify.address_check_sender)
    # Stored before they are counted: computing them again would send every message again.
    outcomes.write.parquet(run.table("outcomes"))
    return notify.delivery_report(spark.read.parquet(run.table("outcomes")))
