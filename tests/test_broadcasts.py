"""Only tables below Spark's broadcast threshold are broadcast; the rows are made up for the test."""

import random

import pytest

from cardwatch.plans import alert_jobs, notify_jobs, report_jobs
from cardwatch.streaming import jobs as stream_jobs
from tests import rows

JOBS = [
    alert_jobs.high_value_alerts,
    alert_jobs.watchlist_alerts,
    alert_jobs.watchlist_alerts_on_arrival,
    alert_jobs.watchlist_alerts_current_entries,
    alert_jobs.deduplicated_high_value_alerts,
    alert_jobs.high_value_alerts_current_customers,
    notify_jobs.high_value_alert_emails,
    notify_jobs.watchlist_alert_emails,
    stream_jobs.notification_outbox,
    stream_jobs.notification_delivery_report,
    report_jobs.category_trends_approx,
    report_jobs.fraud_trends_by_category,
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A table folder in which every table is above the threshold set below."""
    root, text = tmp_path_factory.mktemp("tables"), random.Random(1)
    names = [f"{text.getrandbits(256):x}" for _ in range(2000)]
    cards = [f"4{i:015d}" for i in range(2000)]
    rows.messages(spark, [rows.payload(f"T{i}", customer=f"C{i}", card=cards[i], merchant_name=40 * names[i],
                                        merchant_category=40 * names[i])
                          for i in range(2000)]).coalesce(1).write.parquet(f"{root}/card_messages.parquet")
    rows.customers(spark, [rows.customer(f"C{i}", limit=50.0, email=f"{names[i]}@example.com")
                           for i in range(2000)]).coalesce(1).write.parquet(f"{root}/cardholders.parquet")
    rows.drops(spark, [rows.entry(f"WL{i}", cards[i], reason_description=names[i])
                       for i in range(2000)]).coalesce(1).write.parquet(f"{root}/watchlist_drops.parquet")
    return str(root)


def store_with(spark, tables, job, threshold, largest):
    settings = {"spark.sql.autoBroadcastJoinThreshold": threshold, "spark.sql.maxBroadcastTableSize": largest}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        job(spark, tables).write.format("noop").mode("overwrite").save()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_large_tables_are_not_broadcast(spark, tables, job):
    store_with(spark, tables, job, "4k", "3m")


@pytest.mark.parametrize("job", [report_jobs.category_trends_approx, report_jobs.fraud_trends_by_category], ids=lambda j: j.__name__)
def test_customers_are_not_broadcast_for_seeming_small(spark, tables, job):
    """The ids alone are estimated below this threshold, though they take more; any broadcast fails."""
    store_with(spark, tables, job, "40k", "1k")
