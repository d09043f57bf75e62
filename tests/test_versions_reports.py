"""Versioned views, report laws and approximate counts."""

import datetime as dt

from pyspark.sql import functions as F

from cardwatch.operators import cleaning, reports, versions
from cardwatch.plans import layer_jobs, report_jobs
from cardwatch.sources.watchlist_files import land_watchlist_files
from tests import rows
from tests.conftest import data_dir


def test_watchlist_history_skips_identical_redrops(spark):
    contents = [rows.entry("WL1", "4000"), rows.entry("WL1", "4000"),
                rows.entry("WL1", "4000", status="INACTIVE"), rows.entry("WL2", "4001")]
    wl = cleaning.clean_watchlist(land_watchlist_files(rows.drops(spark, contents)))
    hist = versions.watchlist_history(wl).orderBy("watchlist_id", "valid_from").collect()
    assert [(r.watchlist_id, r.status, r.is_current) for r in hist] == [
        ("WL1", "ACTIVE", False), ("WL1", "INACTIVE", True), ("WL2", "ACTIVE", True)]
    assert hist[0].valid_to == hist[1].valid_from
    current = {r.watchlist_id: r.status for r in versions.watchlist_current(wl).collect()}
    assert current == {"WL1": "INACTIVE", "WL2": "ACTIVE"}


def test_current_customers_ignore_invalid_versions_and_merge_in_any_order(spark):
    old = dt.datetime(2025, 1, 1, tzinfo=rows.UTC)
    new = dt.datetime(2025, 6, 1, tzinfo=rows.UTC)
    raw = [rows.customer("C1", limit=1.0, updated=old), rows.customer("C1", limit=2.0, updated=new, age=0),
           rows.customer("C2", limit=3.0, updated=old), rows.customer("C2", limit=4.0, updated=new)]
    clean = cleaning.clean_customers(rows.customers(spark, raw))
    got = {r.customer_id: r.transaction_limit for r in versions.customers_current(clean).collect()}
    assert got == {"C1": 1.0, "C2": 4.0}
    late_first = versions.merge_customers(clean.where("transaction_limit = 4.0"), clean.where("transaction_limit <> 4.0"))
    assert {r.customer_id: r.transaction_limit for r in late_first.collect()} == got
    hist = versions.customer_history(clean).where("customer_id = 'C2'").orderBy("valid_from").collect()
    assert [r.is_current for r in hist] == [False, True] and hist[0].valid_to == hist[1].valid_from


def test_risk_tier_rules(spark):
    df = spark.createDataFrame([(80.0, None, None), (50.0, None, None), (49.0, None, None), (10.0, None, 2),
                                (10.0, None, 3), (10.0, 1, None), (None, None, None)],
                               "risk_score double, fraud_alert_count bigint, high_value_alert_count bigint")
    got = [r.t for r in df.select(reports.risk_tier(F.col("risk_score"), F.col("fraud_alert_count"),
                                                    F.col("high_value_alert_count")).alias("t")).collect()]
    assert got == ["HIGH", "MEDIUM", "LOW", "LOW", "MEDIUM", "HIGH", "LOW"]


def test_tier_counts_cover_every_customer_row(spark):
    folder = data_dir("sf0.001")
    total = sum(r.profiles for r in report_jobs.risk_tier_counts(spark, folder).collect())
    assert total == layer_jobs.clean_customers(spark, folder).count()


def _within(approx, exact):
    return approx == 0 if exact == 0 else abs(approx - exact) <= 0.05 * exact


def test_approximate_counts_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {r.customer_id: r for r in report_jobs.customer_activity(spark, folder).collect()}
    for r in report_jobs.customer_unique_merchants_approx(spark, folder).collect():
        e = exact[r.customer_id]
        assert r.total_transactions == e.total_transactions
        assert _within(r.approx_unique_merchants, e.unique_merchants)
        assert _within(r.approx_unique_countries, e.unique_countries)
    days = {r.transaction_date: r for r in report_jobs.daily_transaction_summary(spark, folder).collect()}
    for r in report_jobs.daily_unique_counts_approx(spark, folder).collect():
        assert _within(r.approx_unique_customers, days[r.transaction_date].unique_customers)
        assert _within(r.approx_unique_merchants, days[r.transaction_date].unique_merchants)
