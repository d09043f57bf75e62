"""Builders for small hand-made inputs in the raw table layouts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import MESSAGE_SCHEMA, WATCHLIST_DROP_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=UTC)

CUSTOMER_DDL = ("customer_id string, card_number string, card_type string, first_name string, "
                "last_name string, email string, age int, gender string, city string, country string, "
                "state string, account_open_date string, annual_income double, transaction_limit double, "
                "risk_score double, customer_segment string, preferred_spending_min double, "
                "preferred_spending_max double, preferred_city string, preferred_country string, "
                "trusted_device_id string, update_timestamp timestamp")
MERCHANT_DDL = ("merchant_id string, merchant_name string, merchant_category string, city string, "
                "country string, merchant_risk string, is_blacklisted boolean")


def payload(txn_id: str, customer: str = "CUST1", seconds: float = 0, amount=100.0, city: str = "Mumbai",
            card: str = "4000000000000001", **extra) -> dict:
    ts = T0 + dt.timedelta(seconds=seconds)
    text = ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "") + "Z"
    doc = {"transaction_id": txn_id, "customer_id": customer, "card_number": card, "merchant_id": "MER1",
           "merchant_name": "Shop", "merchant_category": "Grocery", "amount": amount, "currency": "INR",
           "transaction_type": "PURCHASE", "payment_channel": "POS", "device_id": "DEV1", "city": city,
           "country": "IN", "transaction_timestamp": text, "is_international": False, "status": "APPROVED"}
    doc.update(extra)
    return doc


def messages(spark: SparkSession, values: list, start_offset: int = 0) -> DataFrame:
    """Topic records with the given values (dicts become JSON text; str and None are taken as is)."""
    rows = []
    for i, v in enumerate(values):
        text = json.dumps(v) if isinstance(v, dict) else v
        key = v.get("transaction_id") if isinstance(v, dict) else None
        rows.append((key.encode() if isinstance(key, str) else None,
                     text.encode() if text is not None else None, "cards", 0, start_offset + i,
                     T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def customer(customer_id="CUST1", limit=1000.0, age=30, first="Asha", last="Rao", email="asha@example.com",
             device="DEV1", risk=10.0, updated=None, card="4000000000000001", **kw) -> dict:
    row = {"customer_id": customer_id, "card_number": card, "card_type": "VISA", "first_name": first,
           "last_name": last, "email": email, "age": age, "gender": "F", "city": "Mumbai", "country": "in",
           "state": "MH", "account_open_date": "2020-01-15", "annual_income": 50000.0,
           "transaction_limit": limit, "risk_score": risk, "customer_segment": "Regular",
           "preferred_spending_min": 1.0, "preferred_spending_max": 10.0, "preferred_city": "Mumbai",
           "preferred_country": "IN", "trusted_device_id": device,
           "update_timestamp": updated or dt.datetime(2025, 1, 1, tzinfo=UTC)}
    row.update(kw)
    return row


def customers(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [c.split(" ")[0] for c in CUSTOMER_DDL.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], CUSTOMER_DDL)


def merchants(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, MERCHANT_DDL)


def drops(spark: SparkSession, contents: list, start: dt.datetime = T0) -> DataFrame:
    """Watchlist landing listing: one file per content (dicts become JSON text)."""
    rows = []
    for i, c in enumerate(contents):
        text = json.dumps(c) if isinstance(c, dict) else c
        rows.append((f"landing/wl_{i:05d}.json", start + dt.timedelta(minutes=i), len(text or ""), text))
    return spark.createDataFrame(rows, WATCHLIST_DROP_SCHEMA)


def entry(wid: str, card: str, risk: str = "HIGH", status: str = "ACTIVE", **kw) -> dict:
    doc = {"watchlist_id": wid, "entity_id": card, "watch_type": "CARD", "effective_from": "2026-01-01T00:00:00Z",
           "action": "block", "status": status, "risk_level": risk, "reason_code": "SKIMMING",
           "reason_description": "Card data captured", "reported_by": "analyst_1",
           "reported_source": "BANK", "city": "Delhi", "country": "in"}
    doc.update(kw)
    return doc
