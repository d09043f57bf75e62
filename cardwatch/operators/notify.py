"""Customer notifications for alerts.

Messages are rendered with built-in string functions (no Python), one per
alert with a recipient.  Values are HTML-escaped and NULLs print as
``n/a``.  Message ids are stable -- derived from the alert -- so a replayed
batch rewrites the same messages instead of adding new ones, and a sender can
use them to drop duplicates.

Delivery runs on executors (``mapInPandas``) through a caller-supplied
``send(message) -> None`` that raises on failure; one failure does not stop
the batch, and every message's outcome is reported.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.ids import alert_id
from cardwatch.functions.temporal import utc_text
from cardwatch.functions.text import format_money, format_percent, html_escape, or_na

ALARM = "\U0001F6A8"
MESSAGE_COLUMNS = ["message_id", "recipient", "subject", "body"]


def _v(col: Column) -> Column:
    """A value ready for HTML: escaped, NULL as n/a."""
    return or_na(html_escape(col))


def _greeting(name: Column) -> Column:
    return html_escape(F.when(F.coalesce(name, F.lit("")) == "", F.lit("Valued Customer")).otherwise(name))


def _money(col: Column) -> Column:
    return or_na(format_money(col))


def _percent(col: Column) -> Column:
    return or_na(format_percent(col))


def _row(label: str, value: Column) -> Column:
    return F.concat(F.lit(f"<tr><th align=\"left\">{label}</th><td>"), value, F.lit("</td></tr>"))


def _body(title: str, intro: str, rows: list[Column], name: Column, closing: str) -> Column:
    return F.concat(
        F.lit(f"<html><body><h2>{title}</h2><p>Dear "), _greeting(name), F.lit(f",</p><p>{intro}</p><table>"),
        *rows, F.lit(f"</table><p>{closing}</p></body></html>"))


def _recipient_rows(alerts: DataFrame) -> DataFrame:
    return alerts.where(F.col("customer_email").isNotNull() & (F.col("customer_email") != ""))


def _subject(kind: str) -> Column:
    return F.concat(F.lit(f"{ALARM} {kind} - "), or_na(F.col("currency")), F.lit(" "), _money(F.col("amount")))


def _common_rows() -> list[Column]:
    return [
        _row("Transaction", _v(F.col("transaction_id"))),
        _row("Amount", F.concat(_v(F.col("currency")), F.lit(" "), _money(F.col("amount")))),
        _row("Merchant", _v(F.col("merchant_name"))),
        _row("Location", F.concat(_v(F.col("transaction_city")), F.lit(", "), _v(F.col("transaction_country")))),
        _row("Time (UTC)", _v(utc_text(F.col("transaction_timestamp")))),
    ]


def render_high_value_messages(alerts: DataFrame) -> DataFrame:
    """One message per high-value alert with a recipient: message_id, recipient, subject, body."""
    excess = F.concat(_v(F.col("currency")), F.lit(" "), _money(F.col("amount_over_limit")),
                      F.lit(" ("), _percent(F.col("percent_over_limit")), F.lit("%)"))
    body = _body("High-Value Transaction Alert",
                 "A transaction on your card reached your transaction limit.",
                 _common_rows() + [_row("Over your limit by", excess)],
                 F.col("customer_full_name"),
                 "If you did not make this transaction, contact your bank immediately.")
    return _recipient_rows(alerts).select(
        F.concat(F.col("alert_id"), F.lit(":"), F.col("customer_email")).alias("message_id"),
        F.col("customer_email").alias("recipient"),
        _subject("High-Value Transaction Alert").alias("subject"),
        body.alias("body"))


def render_watchlist_messages(alerts: DataFrame) -> DataFrame:
    """One message per watchlist alert with a recipient, naming the entry's risk, reason and action."""
    excess = F.concat(_money(F.col("amount_over_limit")), F.lit(" ("),
                      _percent(F.col("percent_over_limit")), F.lit("%)"))
    body = _body("Fraud Card Alert",
                 "A transaction was made with a card on our fraud watchlist.",
                 _common_rows() + [
                     _row("Watchlist risk level", _v(F.col("watchlist_risk_level"))),
                     _row("Reason", _v(F.col("watchlist_reason_description"))),
                     _row("Action", _v(F.col("watchlist_action"))),
                     _row("Amount over limit", excess)],
                 F.col("customer_full_name"),
                 "If you did not make this transaction, contact your bank immediately.")
    mid = F.concat(alert_id(F.col("transaction_id"), F.col("transaction_timestamp")), F.lit(":"),
                   F.col("watchlist_id"), F.lit(":"), F.col("customer_email"))
    return _recipient_rows(alerts).select(
        mid.alias("message_id"),
        F.col("customer_email").alias("recipient"),
        _subject("Fraud Card Alert").alias("subject"),
        body.alias("body"))


DELIVERY_SCHEMA = ("message_id string, kind string, recipient string, batch_id bigint, "
                   "delivered boolean, error string")


def delivery_outcomes(outbox: DataFrame, send: Callable[[dict], None]) -> DataFrame:
    """Send every outbox message on the executors and report its outcome.

    ``send`` receives a dict with message_id, kind, recipient, subject, body
    and raises to signal failure.  It runs once per message, partition-parallel.
    """
    cols = ["message_id", "kind", "recipient", "subject", "body", "batch_id"]

    def deliver(batches):
        import pandas as pd
        for pdf in batches:
            delivered, errors = [], []
            for rec in pdf.to_dict("records"):
                try:
                    send(rec)
                    delivered.append(True)
                    errors.append(None)
                except Exception as exc:  # a failed message is reported, not fatal
                    delivered.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({
                "message_id": pdf["message_id"].astype("object"),
                "kind": pdf["kind"].astype("object"),
                "recipient": pdf["recipient"].astype("object"),
                "batch_id": pdf["batch_id"].astype("int64"),
                "delivered": pd.Series(delivered, index=pdf.index, dtype="bool"),
                "error": pd.Series(errors, index=pdf.index, dtype="object"),
            })

    return outbox.select(*cols).mapInPandas(deliver, DELIVERY_SCHEMA)


def delivery_report(outcomes: DataFrame) -> DataFrame:
    """Each message's outcome beside its batch's totals (sent, failed)."""
    totals = outcomes.groupBy("kind", "batch_id").agg(
        F.count_if(F.col("delivered")).alias("batch_sent"),
        F.count_if(~F.col("delivered")).alias("batch_failed"))
    return outcomes.join(totals, ["kind", "batch_id"], "left").select(
        "message_id", "kind", "batch_id", "recipient", "delivered", "error", "batch_sent", "batch_failed")


def address_check_sender(message: dict) -> None:
    """A sender for dry runs: accepts plausible addresses, rejects others, sends nothing."""
    recipient = message.get("recipient") or ""
    local, _, domain = recipient.partition("@")
    if not local or "." not in domain or " " in recipient:
        raise ValueError(f"undeliverable address {recipient!r}")
