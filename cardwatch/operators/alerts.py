"""Alert operators: over-limit spending and watchlisted cards.

* ``high_value_alerts``: each transaction paired with every customer row of
  the same ``customer_id`` whose ``transaction_limit`` it reaches.  The limit
  test follows the join, so Catalyst turns the outer join into an inner join
  and, with adaptive execution, broadcasts the customer side only when it is
  measured to be small; a skewed customer is split by AQE's skew-join handling.
* ``watchlist_alerts``: each transaction paired with every watchlist entry
  whose ``entity_id`` equals its card number, then with the customer's rows
  (or none).  Entry status, action and effective time do not take part in the
  match, so two entries for one card give two alerts.

Both take the alert clock as a column so tests and replays can pin it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.ids import alert_id
from cardwatch.functions.text import full_name
from cardwatch.schemas import HIGH_VALUE_ALERT_COLUMNS, WATCHLIST_ALERT_COLUMNS

_HV_TXN = ["transaction_id", "customer_id", "card_number", "amount", "currency",
           "transaction_timestamp", "transaction_type", "status", "merchant_id", "merchant_name",
           "merchant_category", "city", "country", "is_international", "payment_channel",
           "device_id"]
_HV_CUST = ["customer_id", "card_number", "first_name", "last_name", "email", "city", "country",
            "risk_score", "transaction_limit", "annual_income"]


def high_value_alerts(txns: DataFrame, customers: DataFrame,
                      alert_time: Column | None = None) -> DataFrame:
    """One alert per (transaction, customer row) with ``amount >= transaction_limit``.

    A NULL amount or limit never alerts.  ``percent_over_limit`` is
    ``amount / limit * 100`` and NULL for a zero limit.
    """
    stamp = alert_time if alert_time is not None else F.current_timestamp()
    t = txns.select(*_HV_TXN).alias("t")
    c = customers.select(*_HV_CUST).alias("c")
    joined = t.join(c, F.col("t.customer_id") == F.col("c.customer_id"), "inner").where(
        F.col("t.amount") >= F.col("c.transaction_limit"))
    amount, limit = F.col("t.amount"), F.col("c.transaction_limit")
    return joined.select(
        alert_id(F.col("t.transaction_id"), F.col("t.transaction_timestamp")).alias("alert_id"),
        F.col("t.transaction_id").alias("transaction_id"),
        F.col("t.customer_id").alias("customer_id"),
        F.col("t.card_number").alias("transaction_card_number"),
        amount.alias("amount"),
        F.col("t.currency").alias("currency"),
        F.col("t.transaction_timestamp").alias("transaction_timestamp"),
        F.col("t.transaction_type").alias("transaction_type"),
        F.col("t.status").alias("transaction_status"),
        F.col("t.merchant_id").alias("merchant_id"),
        F.col("t.merchant_name").alias("merchant_name"),
        F.col("t.merchant_category").alias("merchant_category"),
        F.col("t.city").alias("transaction_city"),
        F.col("t.country").alias("transaction_country"),
        F.col("t.is_international").alias("is_international"),
        F.col("t.payment_channel").alias("payment_channel"),
        F.col("t.device_id").alias("device_id"),
        full_name(F.col("c.first_name"), F.col("c.last_name")).alias("customer_full_name"),
        F.col("c.first_name").alias("customer_first_name"),
        F.col("c.last_name").alias("customer_last_name"),
        F.col("c.email").alias("customer_email"),
        F.col("c.city").alias("customer_city"),
        F.col("c.country").alias("customer_country"),
        F.col("c.card_number").alias("customer_card_number"),
        F.col("c.risk_score").alias("customer_risk_score"),
        limit.alias("transaction_limit"),
        F.col("c.annual_income").alias("annual_income"),
        (amount - limit).alias("amount_over_limit"),
        (F.try_divide(amount, limit) * F.lit(100.0)).alias("percent_over_limit"),
        stamp.alias("alert_timestamp"),
    ).select(*HIGH_VALUE_ALERT_COLUMNS)


_WL_TXN = ["transaction_id", "customer_id", "card_number", "amount", "currency", "merchant_name",
           "merchant_category", "transaction_timestamp", "city", "country", "payment_channel",
           "device_id", "is_international"]
_WL_ENTRY = ["watchlist_id", "entity_id", "risk_level", "reason_code", "reason_description",
             "action", "effective_from", "status"]
_WL_CUST = ["customer_id", "first_name", "last_name", "email", "city", "country",
            "transaction_limit", "risk_score"]


def watchlist_matches(txns: DataFrame, watchlist: DataFrame, arrival_column: str | None = None,
                      time_bound: str | None = None) -> DataFrame:
    """Transactions paired with every watchlist entry listing their card (exact text).

    With ``arrival_column`` (a timestamp column of ``txns``, e.g. the broker
    time of its record) an entry matches only if its file landed at or before
    that time, as a stream joined to a watchlist snapshot would see it.

    With ``time_bound`` (such as "30 days") an entry matches only transactions up to so long before and after
    its ``effective_from``.  Between streams this lets Spark drop rows from the join state once no match can follow.
    """
    t_cols = list(_WL_TXN) + ([arrival_column] if arrival_column else [])
    w_cols = list(_WL_ENTRY) + (["source_file_modified_time"] if arrival_column else [])
    t = txns.select(*t_cols).alias("t")
    w = watchlist.select(*w_cols).alias("w")
    cond = F.col("t.card_number") == F.col("w.entity_id")
    if arrival_column:
        cond = cond & (F.col("w.source_file_modified_time") <= F.col(f"t.{arrival_column}"))
    if time_bound:
        bound = F.expr(f"INTERVAL {time_bound}")
        at = F.col("t.transaction_timestamp")
        cond = cond & (F.col("w.effective_from") >= at - bound) & (F.col("w.effective_from") <= at + bound)
    return t.join(w, cond, "inner").select(
        *[F.col(f"t.{c}").alias(c) for c in _WL_TXN],
        *[F.col(f"w.{c}").alias(f"w_{c}") for c in _WL_ENTRY])


def attach_watchlist_customers(matches: DataFrame, customers: DataFrame,
                               alert_time: Column | None = None) -> DataFrame:
    """Attach every customer row of the match's customer (or none) and shape the alert."""
    stamp = alert_time if alert_time is not None else F.current_timestamp()
    m = matches.alias("m")
    c = customers.select(*_WL_CUST).alias("c")
    joined = m.join(c, F.col("m.customer_id") == F.col("c.customer_id"), "left")
    amount, limit = F.col("m.amount"), F.col("c.transaction_limit")
    excess = amount - limit
    return joined.select(
        F.col("m.transaction_id").alias("transaction_id"),
        F.col("m.customer_id").alias("customer_id"),
        F.col("m.card_number").alias("card_number"),
        amount.alias("amount"),
        F.col("m.currency").alias("currency"),
        F.col("m.merchant_name").alias("merchant_name"),
        F.col("m.merchant_category").alias("merchant_category"),
        F.col("m.transaction_timestamp").alias("transaction_timestamp"),
        F.col("m.city").alias("transaction_city"),
        F.col("m.country").alias("transaction_country"),
        F.col("m.payment_channel").alias("payment_channel"),
        F.col("m.device_id").alias("device_id"),
        F.col("m.is_international").alias("is_international"),
        full_name(F.col("c.first_name"), F.col("c.last_name")).alias("customer_full_name"),
        F.col("c.email").alias("customer_email"),
        F.col("c.city").alias("customer_city"),
        F.col("c.country").alias("customer_country"),
        limit.alias("transaction_limit"),
        F.col("c.risk_score").alias("customer_risk_score"),
        F.col("m.w_watchlist_id").alias("watchlist_id"),
        F.col("m.w_risk_level").alias("watchlist_risk_level"),
        F.col("m.w_reason_code").alias("watchlist_reason_code"),
        F.col("m.w_reason_description").alias("watchlist_reason_description"),
        F.col("m.w_action").alias("watchlist_action"),
        F.col("m.w_effective_from").alias("watchlist_effective_from"),
        F.col("m.w_status").alias("watchlist_status"),
        excess.alias("amount_over_limit"),
        (F.try_divide(excess, limit) * F.lit(100.0)).alias("percent_over_limit"),
        stamp.alias("alert_timestamp"),
    ).select(*WATCHLIST_ALERT_COLUMNS)


def watchlist_alerts(txns: DataFrame, watchlist: DataFrame, customers: DataFrame,
                     alert_time: Column | None = None, arrival_column: str | None = None,
                     time_bound: str | None = None) -> DataFrame:
    """One alert per (transaction, matching watchlist entry, customer row or none)."""
    return attach_watchlist_customers(watchlist_matches(txns, watchlist, arrival_column, time_bound),
                                      customers, alert_time)


def missed_alerts(alerts: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``alerts`` without those of ``stored``, counting copies; the alert time is not compared.

    An alert that occurs three times and is stored once is missing twice.
    """
    known = [c for c in alerts.columns if c != "alert_timestamp"]
    missing = alerts.select(*known).exceptAll(stored.select(*known))
    return missing.withColumn("alert_timestamp", F.current_timestamp()).select(*alerts.columns)
