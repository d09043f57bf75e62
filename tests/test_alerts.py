"""Alert edge cases on made-up transactions, customers and watchlist entries."""

import hashlib

from pyspark.sql import functions as F

from cardwatch.operators import alerts, cleaning
from cardwatch.sources.messages import land_messages
from cardwatch.sources.watchlist_files import land_watchlist_files
from tests import rows


def _txns(spark, docs):
    return cleaning.clean_transactions(land_messages(rows.messages(spark, docs)))


def _watchlist(spark, entries):
    return cleaning.clean_watchlist(land_watchlist_files(rows.drops(spark, entries)))


def test_limit_boundary_and_percentages(spark):
    txns = _txns(spark, [rows.payload("T1", amount=999.99), rows.payload("T2", amount=1000.0),
                         rows.payload("T3", amount=1500.0)])
    cust = cleaning.clean_customers(rows.customers(spark, [rows.customer("CUST1", limit=1000.0)]))
    got = {r.transaction_id: r for r in alerts.high_value_alerts(txns, cust).collect()}
    assert sorted(got) == ["T2", "T3"]
    assert got["T2"].amount_over_limit == 0 and got["T2"].percent_over_limit == 100
    assert got["T3"].percent_over_limit == 150
    expected_id = hashlib.md5(("T2" + "2026-03-01 12:00:00").encode()).hexdigest()
    assert got["T2"].alert_id == expected_id


def test_zero_and_null_limits(spark):
    txns = _txns(spark, [rows.payload("T1", customer="C0", amount=10.0),
                         rows.payload("T2", customer="CN", amount=10.0)])
    cust = cleaning.clean_customers(rows.customers(spark, [rows.customer("C0", limit=0.0),
                                                           rows.customer("CN", limit=None)]))
    got = alerts.high_value_alerts(txns, cust).collect()
    assert [(r.transaction_id, r.percent_over_limit) for r in got] == [("T1", None)]


def test_customer_versions_multiply_alerts(spark):
    txns = _txns(spark, [rows.payload("T1", amount=5000.0)])
    cust = cleaning.clean_customers(rows.customers(spark, [rows.customer(limit=1000.0),
                                                           rows.customer(limit=2000.0)]))
    assert alerts.high_value_alerts(txns, cust).count() == 2


def test_watchlist_match_semantics(spark):
    card, other = "4000000000000001", "4000000000000002"
    txns = _txns(spark, [rows.payload("T1", amount=1500.0, card=card),
                         rows.payload("T2", amount=250.0, card=card),
                         rows.payload("T3", customer="UNKNOWN", amount=10.0, card=other)])
    wl = _watchlist(spark, [rows.entry("WL1", card), rows.entry("WL2", card, status="INACTIVE"),
                            rows.entry("WL3", other), rows.entry("WL4", " " + card)])
    cust = cleaning.clean_customers(rows.customers(spark, [rows.customer(limit=1000.0)]))
    got = alerts.watchlist_alerts(txns, wl, cust).collect()
    by_txn = {}
    for r in got:
        by_txn.setdefault(r.transaction_id, []).append(r)
    assert len(by_txn["T1"]) == 3 and len(by_txn["T2"]) == 3  # WL1, WL2 and the trimmed WL4
    t1 = by_txn["T1"][0]
    assert t1.percent_over_limit == 50 and t1.amount_over_limit == 500
    t2 = by_txn["T2"][0]
    assert t2.amount_over_limit == -750 and t2.percent_over_limit == -75
    (t3,) = by_txn["T3"]
    assert t3.customer_full_name == "" and t3.transaction_limit is None and t3.percent_over_limit is None


def test_on_arrival_needs_entry_landed_first(spark):
    card = "4000000000000001"
    raw = land_messages(rows.messages(spark, [rows.payload("T1", card=card), rows.payload("T2", card=card)]))
    txns = cleaning.clean_transactions(raw, keep_record=True)
    # the entry lands 30 seconds after the first record, before the second's broker time is known late
    wl = _watchlist(spark, [rows.entry("WL1", card)]).withColumn(
        "source_file_modified_time", F.lit(rows.T0).cast("timestamp") + F.expr("INTERVAL 1 SECOND"))
    cust = cleaning.clean_customers(rows.customers(spark, [rows.customer()]))
    got = alerts.watchlist_alerts(txns, wl, cust, arrival_column="broker_timestamp").collect()
    assert [r.transaction_id for r in got] == ["T2"]
