"""Streaming stages of the monitoring flow.

Each stage reads a stream, applies the same operators as the batch jobs and
appends to a checkpointed table:

* topic records -> raw transactions -> cleaned transactions
* watchlist files -> raw watchlist -> cleaned watchlist
* raw customer records -> cleaned customers
* cleaned transactions + customer snapshot -> high-value alerts (stateless)
* cleaned transactions + cleaned watchlist -> watchlist alerts (stream-stream
  join under event-time watermarks)
* cleaned transactions -> deduplicated transactions (within the watermark)
* cleaned transactions -> scored transactions (each customer's last few as state)
* alert tables -> notification outbox (idempotent per micro-batch)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.operators import alerts, cleaning, notify, scoring, versions
from cardwatch.operators.quality import CUSTOMER_RULES, TRANSACTION_RULES, WATCHLIST_RULES, Rule, failure_counts, keep_valid
from cardwatch.operators.scoring import RuleSettings
from cardwatch.plans.storage import is_stored, read_parts, write_parts
from cardwatch.schemas import MESSAGE_SCHEMA, PAYLOAD_COLUMNS, WATCHLIST_DROP_SCHEMA
from cardwatch.sources.messages import land_messages
from cardwatch.sources.watchlist_files import land_watchlist_files
from cardwatch.streaming.runner import run_foreach_batch, run_to_table, stream_source, table_stream

WATERMARK_DELAY = "10 minutes"


def ingest_messages(spark: SparkSession, records: str, raw_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Land topic records (Parquet files in the record layout) into the raw transactions table."""
    source, options = stream_source(spark, records)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    run_to_table(land_messages(reader.parquet(source)), raw_dir, checkpoint)


QUALITY_COUNTS = "table_name string, batch_id bigint, rule string, action string, checked_rows bigint, failed_rows bigint"


def keep_valid_and_count(conformed: DataFrame, rules: list[Rule], name: str, out_dir: str, checkpoint: str, counts_dir: str) -> None:
    """Append the rows that pass all drop rules, and store for every micro-batch how many rows failed each rule."""
    spark = conformed.sparkSession

    def store(batches: list) -> None:
        found = [(p.batchId, p.observedMetrics[name]) for p in batches if p.numInputRows and name in p.observedMetrics]
        rows = [(name, batch, r.name, r.action, counts["checked_rows"], counts[r.name]) for batch, counts in found for r in rules]
        if rows:
            spark.createDataFrame(rows, QUALITY_COUNTS).coalesce(1).write.mode("append").parquet(counts_dir)

    observed = conformed.observe(name, F.count(F.lit(1)).alias("checked_rows"), *failure_counts(rules))
    run_to_table(keep_valid(observed, rules), out_dir, checkpoint, on_progress=store)


def clean_transactions(spark: SparkSession, raw_dir: str, out_dir: str, checkpoint: str, counts_dir: str,
                       keep_record: bool = True) -> None:
    """Parse the raw stream and append the valid transactions."""
    parsed = cleaning.parse_transactions(table_stream(spark, raw_dir), keep_record=keep_record)
    keep_valid_and_count(parsed, TRANSACTION_RULES, "transactions", out_dir, checkpoint, counts_dir)


def ingest_watchlist(spark: SparkSession, drops: str, raw_dir: str, checkpoint: str) -> None:
    """Land watchlist files (a listing of path, time, size and text) into the raw watchlist table."""
    source, options = stream_source(spark, drops)
    listing = spark.readStream.schema(WATCHLIST_DROP_SCHEMA).options(**options).parquet(source)
    run_to_table(land_watchlist_files(listing), raw_dir, checkpoint)


def clean_watchlist(spark: SparkSession, raw_dir: str, out_dir: str, checkpoint: str, counts_dir: str) -> None:
    """Conform landed watchlist entries as a stream and append the valid ones."""
    conformed = cleaning.conform_watchlist(table_stream(spark, raw_dir))
    keep_valid_and_count(conformed, WATCHLIST_RULES, "watchlist", out_dir, checkpoint, counts_dir)


def clean_customers(spark: SparkSession, raw_records: str, out_dir: str, checkpoint: str, counts_dir: str) -> None:
    """Conform raw customer records as a stream and append the valid ones."""
    conformed = cleaning.conform_customers(table_stream(spark, raw_records))
    keep_valid_and_count(conformed, CUSTOMER_RULES, "customers", out_dir, checkpoint, counts_dir)


def high_value_alerts(spark: SparkSession, txn_dir: str, customers_dir: str, out_dir: str,
                      checkpoint: str) -> None:
    """Stateless stream-static alerts; the customer snapshot is read afresh for every micro-batch.

    Each batch is written under its own ``batch_id`` folder with overwrite, so
    a batch replayed after a failure replaces its own output instead of adding
    to it.
    """
    txns = table_stream(spark, txn_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        customers = batch.sparkSession.read.parquet(customers_dir)
        out = alerts.high_value_alerts(batch, customers)
        out.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    run_foreach_batch(txns, handle, checkpoint)


def watchlist_alert_stream(spark: SparkSession, txn_dir: str, watchlist_dir: str,
                           customers_dir: str, delay: str = WATERMARK_DELAY,
                           time_bound: str | None = None) -> DataFrame:
    """Stream-stream match of transactions and watchlist entries, either side arriving first.

    Both sides carry a watermark; rows behind the (slower side's) watermark
    are dropped as late.  Without ``time_bound`` the join state keeps every entry and
    transaction for ever.  With it (such as "30 days"), an entry matches only transactions so close to its ``effective_from``, and
    Spark drops older rows from the state.
    """
    txns = table_stream(spark, txn_dir).withWatermark("transaction_timestamp", delay)
    entries = table_stream(spark, watchlist_dir).withWatermark("effective_from", delay)
    customers = spark.read.parquet(customers_dir)
    return alerts.watchlist_alerts(txns, entries, customers, time_bound=time_bound)


def dedup_stream(spark: SparkSession, txn_dir: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Drop redelivered transactions: first record of each id within the watermark."""
    txns = table_stream(spark, txn_dir)
    return (txns.withWatermark("transaction_timestamp", delay)
            .dropDuplicatesWithinWatermark(["transaction_id"]))


# --- stateful scoring -----------------------------------------------------------------------

#: Customers are kept in so many parts, of which a micro-batch rewrites those that it touches.
STATE_BUCKETS = 64
STATE_COLUMNS = ["customer_id", "transaction_id", "transaction_timestamp", "city"]


def latest_transactions(txns: DataFrame, n: int) -> DataFrame:
    """The last ``n`` transactions of each customer, with what later ones need to know of them."""
    latest = Window.partitionBy("bucket", "customer_id").orderBy(F.desc("transaction_timestamp"), F.desc("transaction_id"))
    return txns.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") <= n).select(*STATE_COLUMNS, "bucket")


def score_transactions(spark: SparkSession, txn_dir: str, customers_dir: str, merchants: DataFrame, out_dir: str,
                       state_dir: str, checkpoint: str, settings: RuleSettings = RuleSettings()) -> None:
    """Score transactions as they arrive, with each customer's last few transactions as state.

    A micro-batch is scored like a batch, together with the stored transactions of its customers, so a customer with many rows is
    spread over tasks.  Scores equal batch scores if no transaction comes after a later one
    of its customer in an earlier micro-batch.  A replayed micro-batch replaces its own output.
    """
    needed = max(settings.velocity_min_earlier, settings.card_testing_min_earlier, 1)
    bucket = F.pmod(F.hash("customer_id"), F.lit(STATE_BUCKETS)).alias("bucket")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.select(*PAYLOAD_COLUMNS, bucket, F.lit(True).alias("_new"))
        known = new
        if is_stored(session, state_dir):
            touched = [r.bucket for r in new.select("bucket").distinct().collect()]
            known = new.unionByName(read_parts(session, state_dir, "bucket", touched, before=batch_id), allowMissingColumns=True)
        current = versions.customers_current(session.read.parquet(customers_dir))
        context = scoring.scoring_context(known, current, merchants, settings).where("_new")
        flags = context.select(*PAYLOAD_COLUMNS, *scoring.rule_outcomes(context, settings))
        flags.select(*PAYLOAD_COLUMNS, *scoring.score_columns(settings)).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        write_parts(latest_transactions(known, needed), state_dir, batch_id, "bucket")

    run_foreach_batch(table_stream(spark, txn_dir), handle, checkpoint)


# --- notifications ---------------------------------------------------------------------------

OUTBOX_RENDERERS = {
    "high_value": notify.render_high_value_messages,
    "watchlist": notify.render_watchlist_messages,
}


def outbox_stream(spark: SparkSession, alerts_dir: str, kind: str, outbox_dir: str, checkpoint: str) -> None:
    """Render an alert table's new rows into the outbox, one partition per (kind, batch id).

    A replayed micro-batch overwrites its own partition, so the outbox never
    gains duplicate rows; nothing is sent from the driver.
    """
    render = OUTBOX_RENDERERS[kind]
    stream = table_stream(spark, alerts_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = render(batch).select("message_id", "recipient", "subject", "body")
        out.write.mode("overwrite").parquet(f"{outbox_dir}/kind={kind}/batch_id={batch_id}")

    run_foreach_batch(stream, handle, checkpoint)
