"""Rule boundaries and the time-bucketed history checked against a brute-force version."""

import random

from cardwatch.operators import cleaning, history, scoring, versions
from cardwatch.sources.messages import land_messages
from tests import rows


def _txns(spark, docs):
    return cleaning.clean_transactions(land_messages(rows.messages(spark, docs)))


def _flags(spark, docs, customers=None, merchants=None):
    txns = _txns(spark, docs)
    cust = cleaning.clean_customers(rows.customers(spark, customers or [rows.customer()]))
    merch = rows.merchants(spark, merchants or [("MER1", "Shop", "Grocery", "Mumbai", "IN", "LOW", False)])
    flags = scoring.with_rule_flags(txns, versions.customers_current(cust), merch)
    return {r.transaction_id: r for r in flags.select("*", *scoring.score_columns(),
                                                       scoring.strongest_reason().alias("strongest")).collect()}


def test_high_value_is_strict(spark):
    got = _flags(spark, [rows.payload("A", amount=100000.0), rows.payload("B", amount=100000.01, seconds=3600)])
    assert not got["A"].high_value and got["B"].high_value


def test_impossible_travel_bound_and_direction(spark):
    docs = [rows.payload("A1", customer="C1", city="Delhi"),
            rows.payload("A2", customer="C1", city="London", seconds=1200),
            rows.payload("B1", customer="C2", city="Delhi"),
            rows.payload("B2", customer="C2", city="London", seconds=1201),
            rows.payload("C1", customer="C3", city="London"),
            rows.payload("C2", customer="C3", city="Delhi", seconds=60)]
    got = _flags(spark, docs)
    assert [t for t, r in sorted(got.items()) if r.impossible_travel] == ["A2"]


def test_velocity_fires_on_the_sixth(spark):
    docs = [rows.payload(f"V{i}", seconds=6 * i) for i in range(6)]
    got = _flags(spark, docs)
    assert [t for t, r in sorted(got.items()) if r.velocity] == ["V5"]


def test_card_testing_counts_any_amount(spark):
    docs = [rows.payload(f"K{i}", amount=500.0, seconds=10 * i) for i in range(3)]
    docs.append(rows.payload("K3", amount=20.0, seconds=30))
    got = _flags(spark, docs)
    assert [t for t, r in sorted(got.items()) if r.card_testing] == ["K3"]


def test_score_cap_reason_and_strongest(spark):
    merch = [("MERX", "Bad", "Jewelry", "Delhi", "IN", "LOW", True)]
    doc = rows.payload("S1", amount=150000.0, device_id="NEWDEV", merchant_id="MERX")
    got = _flags(spark, [doc], merchants=merch)["S1"]
    assert got.fraud_score == 100 and got.fraud_reason == "HIGH_VALUE_TRANSACTION"
    assert got.strongest == "BLACKLISTED_MERCHANT"


def test_missing_customer_or_merchant_turns_rules_off(spark):
    doc = rows.payload("M1", customer="NOBODY", merchant_id="MER404", device_id=None)
    got = _flags(spark, [doc])["M1"]
    assert not got.new_device and not got.high_risk_merchant and got.fraud_score == 0
    assert got.fraud_reason == "NORMAL"


def _brute_force(rows_):
    """Previous row and earlier counts per customer by direct scan of the sorted history."""
    out = {}
    by_customer = {}
    for r in rows_:
        by_customer.setdefault(r["customer_id"], []).append(r)
    for seq in by_customer.values():
        seq.sort(key=lambda r: (r["ts"], r["id"]))
        for i, r in enumerate(seq):
            prev = seq[i - 1] if i else None
            e30 = sum(1 for p in seq[:i] if p["ts"] >= r["ts"] - 30)
            e60 = sum(1 for p in seq[:i] if p["ts"] >= r["ts"] - 60)
            out[r["id"]] = (prev["city"] if prev else None, prev["ts"] if prev else None, e30, e60)
    return out


def test_bucketed_history_equals_brute_force(spark):
    rng = random.Random(7)
    cities = ["Delhi", "London", "Mumbai"]
    raw = []
    for i in range(600):
        cust = "HOT" if i % 3 else f"C{rng.randint(0, 20)}"
        # bursts and long gaps, whole seconds so that ties on time occur
        t = rng.choice([rng.randint(0, 400), rng.randint(0, 40000), 3600 * rng.randint(0, 5) - rng.randint(0, 30)])
        raw.append({"id": f"T{i:04d}", "customer_id": cust, "ts": t, "city": rng.choice(cities)})
    docs = [rows.payload(r["id"], customer=r["customer_id"], seconds=r["ts"], city=r["city"]) for r in raw]
    txns = _txns(spark, docs)
    got = history.customer_history(txns, (30, 60), bucket_seconds=1200, horizon_seconds=1200).collect()
    expected = _brute_force(raw)
    assert len(got) == len(raw)
    t0 = rows.T0.timestamp()
    for r in got:
        prev_ts = None if r.previous_timestamp is None else round(r.previous_timestamp.timestamp() - t0)
        assert (r.previous_city, prev_ts, r.earlier_in_30s, r.earlier_in_60s) == expected[r.transaction_id]
