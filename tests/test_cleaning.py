"""Parsing and conforming of dirty inputs; the inputs are made up for the tests."""

import json

from pyspark.sql import functions as F

from cardwatch.operators import cleaning, quality
from cardwatch.sources.messages import land_messages
from cardwatch.sources.watchlist_files import land_watchlist_files
from tests import rows


def _parsed(spark, values):
    return cleaning.parse_transactions(land_messages(rows.messages(spark, values)))


def test_wrong_json_types_give_null_and_text_is_kept(spark):
    doc = rows.payload("T1", customer=" CUST1", amount="12.5", is_international="true", merchant_name=" Shop ")
    doc["currency"] = 5
    out = _parsed(spark, [doc]).first()
    assert out.customer_id == " CUST1" and out.merchant_name == " Shop "
    assert out.amount is None and out.is_international is None and out.currency is None


def test_non_objects_give_all_null_fields(spark):
    values = ['"just text"', "[1, 2]", "42", '{"transaction_id": "T9", "amo', None, "null"]
    got = _parsed(spark, values).collect()
    assert len(got) == len(values)
    assert all(r.transaction_id is None and r.amount is None for r in got)


def test_text_beside_the_object_spoils_the_record(spark):
    good = json.dumps(rows.payload("T1"))
    values = [f" {good}\n", f"{good} junk", f"{good}{good}", f"{good},{good}", f"[{good}]", good.replace('"', "'"), ""]
    got = [r.transaction_id for r in _parsed(spark, values).collect()]
    assert got == ["T1"] + [None] * 6


def test_timestamp_shapes(spark):
    shapes = {
        "2026-03-01T10:00:00Z": "2026-03-01 10:00:00",
        "2026-03-01T15:30:00+05:30": "2026-03-01 10:00:00",
        "2026-03-01T10:00:00.250Z": "2026-03-01 10:00:00.25",
        "2026-03-01 10:00:00": "2026-03-01 10:00:00",
        "01/03/2026 10:00": None,
        " 2026-03-01T10:00:00Z ": None,
        "2026-02-30T10:00:00Z": None,
    }
    docs = [rows.payload(f"T{i}", transaction_timestamp=s) for i, s in enumerate(shapes)]
    got = {r.transaction_id: r.ts for r in _parsed(spark, docs).select(
        "transaction_id", F.col("transaction_timestamp").cast("string").alias("ts")).collect()}
    assert [got[f"T{i}"] for i in range(len(shapes))] == list(shapes.values())


def test_drop_and_warn_rules(spark):
    docs = [rows.payload("T1"), rows.payload("T2", amount=0), rows.payload("T3", amount=None),
            rows.payload("T4", currency=None), {"customer_id": "C"}, "broken",
            rows.payload("", customer=" ")]
    parsed = _parsed(spark, docs)
    kept = quality.keep_valid(parsed, quality.TRANSACTION_RULES)
    assert sorted(r.transaction_id for r in kept.collect()) == ["", "T1", "T2", "T3", "T4"]
    metrics = {r.rule: (r.checked_rows, r.failed_rows)
               for r in quality.quality_metrics(parsed, quality.TRANSACTION_RULES).collect()}
    assert metrics == {"valid_transaction_id": (7, 2), "valid_customer_id": (7, 1),
                       "valid_timestamp": (7, 2), "valid_amount": (7, 4), "valid_currency": (7, 3)}


def test_customers_trim_spaces_not_tabs_and_parse_dates(spark):
    raw = rows.customers(spark, [
        rows.customer("  C1 ", first="\tAsha ", country=" in ", account_open_date="2020-02-30"),
        rows.customer("C2", age=0),
        rows.customer(None),
        rows.customer("C3", account_open_date="15/01/2020", email=None),
        rows.customer("C4", age=None, account_open_date=" 2021-03-04 "),
    ])
    conformed = cleaning.conform_customers(raw)
    got = {r.customer_id: r for r in cleaning.clean_customers(raw).collect()}
    assert sorted(got) == ["C1", "C3"]
    assert got["C1"].first_name == "\tAsha" and got["C1"].country == "IN"
    assert got["C1"].account_open_date is None and got["C3"].account_open_date is None
    dates = {r.customer_id: r.account_open_date for r in conformed.collect()}
    assert str(dates["C4"]) == "2021-03-04"
    metrics = {r.rule: r.failed_rows for r in quality.quality_metrics(conformed, quality.CUSTOMER_RULES).collect()}
    assert metrics == {"valid_customer_id": 1, "valid_age": 2, "valid_email": 1, "valid_card_number": 0}


def test_watchlist_landing_rescues_unknown_fields(spark):
    contents = [
        rows.entry("WL000000001", 4000001234567890, risk=3, case_ref="CASE-1", priority=2),
        '{"watchlist_id": "WL000000002", "entity',
        "",
        rows.entry("WL000000003", " 4000000000000003 ", risk=None),
    ]
    landed = {r.source_file_path: r for r in land_watchlist_files(rows.drops(spark, contents)).collect()}
    assert len(landed) == 3
    first = landed["landing/wl_00000.json"]
    assert first.entity_id == "4000001234567890" and first.risk_level == "3"
    assert json.loads(first._rescued_data) == {"case_ref": "CASE-1", "priority": 2}
    broken = landed["landing/wl_00001.json"]
    assert broken.watchlist_id is None and broken._rescued_data is None
    third = landed["landing/wl_00003.json"]
    assert third.risk_level is None and third._rescued_data is None


def test_watchlist_conform(spark):
    contents = [rows.entry(" WL1 ", " 4000 ", action=" block ", effective_from="01/02/2026"),
                rows.entry(None, "4001"), rows.entry("WL3", "4003", effective_from="2026-01-01 10:00:00")]
    landed = land_watchlist_files(rows.drops(spark, contents))
    got = {r.watchlist_id: r for r in cleaning.clean_watchlist(landed).collect()}
    assert sorted(got) == ["WL1", "WL3"]
    assert got["WL1"].entity_id == "4000" and got["WL1"].action == "BLOCK" and got["WL1"].country == "IN"
    assert got["WL1"].effective_from is None and got["WL3"].effective_from is not None
