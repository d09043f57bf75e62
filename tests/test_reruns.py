"""Jobs that run again: nothing is sent, landed or exported twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.temporal import parse_iso_timestamp
from cardwatch.operators import reports
from cardwatch.plans import export_jobs
from cardwatch.sources.messages import MESSAGE_SCHEMA, kafka_options
from cardwatch.streaming import jobs
from tests.conftest import data_dir


def test_ingest_resumes_in_the_same_run_folder(spark, tmp_path):
    def add(offset):
        row = (b"k", b"{}", "t", 0, offset, dt.datetime(2026, 3, 1))
        spark.createDataFrame([row], MESSAGE_SCHEMA).write.mode("append").parquet(f"{tmp_path}/card_messages.parquet")

    def landed():
        found = jobs.ingest_transaction_messages(spark, str(tmp_path), run_dir=f"{tmp_path}/run")
        return sorted(r.offset for r in found.collect())

    add(1)
    assert landed() == [1]
    add(2)
    assert landed() == [1, 2]
    assert landed() == [1, 2]


def test_each_message_is_sent_once(spark, tmp_path, monkeypatch):
    messages = spark.createDataFrame(
        [(f"m{i}", "high_value", f"a{i}@b.c", "s", "b", 0) for i in range(5)],
        "message_id string, kind string, recipient string, subject string, body string, batch_id long")
    monkeypatch.setattr(jobs, "build_outbox", lambda *_: "")
    monkeypatch.setattr(jobs, "read_outbox", lambda *_: messages)
    log = f"{tmp_path}/sent"

    def send(message):
        with open(log, "a") as f:
            f.write(message["message_id"] + "\n")

    report = jobs.notification_delivery_report(spark, "", send)
    assert report.count() == 5 and {r.batch_sent for r in report.collect()} == {5}
    assert sorted(open(log).read().split()) == [f"m{i}" for i in range(5)]


def test_export_writes_one_file_per_entry(spark, tmp_path):
    entries = export_jobs.export_new_watchlist_entries(spark, data_dir("sf0.001"), f"{tmp_path}/landing")
    files = spark.read.text(f"{tmp_path}/landing")
    assert sorted(r.value for r in files.collect()) == sorted(r.content for r in entries.collect())


def test_late_rows_come_from_the_stream_itself(spark):
    found = jobs.watchlist_late_rows(spark, data_dir("sf0.001")).collect()
    assert found and all(r.late_rows >= 0 for r in found) and sum(r.input_rows for r in found) > 0


def test_subscription_fails_on_lost_records():
    assert "failOnDataLoss" not in kafka_options("h:1", "t", "u", "p")


@pytest.mark.parametrize("text, ok", [("2026-03-01T00:00:00Z", True), (" 2026-03-01T00:00:00Z", False),
                                      ("2026-03-01T00:00:00Z ", False)])
def test_padded_times_are_rejected(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(parse_iso_timestamp(F.col("t")).alias("t")).first().t
    assert (got is not None) == ok


def test_empty_text_counts_as_a_value(spark):
    rows = spark.createDataFrame([("",), (None,)], "m string")
    assert rows.agg(reports.approx_distinct("m")).first()[0] == 1
