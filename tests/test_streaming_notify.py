"""Streaming runs agree with batch; notifications render and replay safely."""

import html

from pyspark.sql import functions as F

from cardwatch.operators import notify
from cardwatch.plans import alert_jobs, layer_jobs
from cardwatch.streaming import jobs, pipeline
from tests.conftest import data_dir

CLOCK = {"alert_timestamp", "ingestion_timestamp"}


def _same_rows(a, b):
    cols = [c for c in a.columns if c not in CLOCK]
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and \
        b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_stream_high_value_alerts_equal_batch(spark):
    folder = data_dir("sf0.001")
    assert _same_rows(jobs.stream_high_value_alerts(spark, folder), alert_jobs.high_value_alerts(spark, folder))


def test_stream_watchlist_alerts_equal_batch_in_one_batch(spark):
    folder = data_dir("sf0.001")
    assert _same_rows(jobs.stream_watchlist_alerts(spark, folder), alert_jobs.watchlist_alerts(spark, folder))


def test_ingest_keeps_every_record(spark):
    folder = data_dir("sf0.001")
    landed = jobs.ingest_transaction_messages(spark, folder)
    raw = layer_jobs.raw_transactions(spark, folder)
    assert _same_rows(landed, raw)


def test_outbox_rerun_adds_nothing(spark):
    folder = data_dir("sf0.001")
    run = jobs.new_run(spark, "test_outbox")
    outbox = jobs.build_outbox(spark, folder, run)
    before = jobs.read_outbox(spark, outbox).count()
    pipeline.outbox_stream(spark, run.table("high_value_alerts"), "high_value", outbox,
                           run.checkpoint("outbox_high_value"))
    assert jobs.read_outbox(spark, outbox).count() == before
    rendered = (notify.render_high_value_messages(alert_jobs.high_value_alerts(spark, folder)).count()
                + notify.render_watchlist_messages(alert_jobs.watchlist_alerts(spark, folder)).count())
    assert before == rendered


def test_rendering_escapes_and_formats(spark):
    # the alert row below is made up for the test
    row = {"alert_id": "abc", "customer_email": "a@example.com", "customer_full_name": "<Ann & Bo>",
           "currency": "INR", "amount": 12345.5, "transaction_id": "T1", "merchant_name": None,
           "transaction_city": "Delhi", "transaction_country": "IN", "amount_over_limit": 2345.5,
           "percent_over_limit": 1234.5678}
    ddl = ("alert_id string, customer_email string, customer_full_name string, currency string, amount double, "
           "transaction_id string, merchant_name string, transaction_city string, transaction_country string, "
           "amount_over_limit double, percent_over_limit double")
    cols = [c.split(" ")[0] for c in ddl.split(", ")]
    df = spark.createDataFrame([tuple(row[c] for c in cols)], ddl).withColumn(
        "transaction_timestamp", F.current_timestamp())
    msg = notify.render_high_value_messages(df).first()
    assert msg.message_id == "abc:a@example.com"
    assert msg.subject == "\U0001F6A8 High-Value Transaction Alert - INR 12,345.50"
    assert html.escape("<Ann & Bo>") in msg.body and "n/a" in msg.body and "(1234.6%)" in msg.body
    nameless = notify.render_high_value_messages(df.withColumn("customer_full_name", F.lit(""))).first()
    assert "Valued Customer" in nameless.body


def test_delivery_report_isolates_failures(spark):
    # made-up outbox rows: one deliverable and one malformed address
    outbox = spark.createDataFrame(
        [("m1", "high_value", "a@example.com", "s", "b", 0), ("m2", "high_value", "broken", "s", "b", 0)],
        "message_id string, kind string, recipient string, subject string, body string, batch_id bigint")
    report = {r.message_id: r for r in notify.delivery_report(
        notify.delivery_outcomes(outbox, notify.address_check_sender)).collect()}
    assert report["m1"].delivered and not report["m2"].delivered
    assert report["m1"].batch_sent == 1 and report["m1"].batch_failed == 1
