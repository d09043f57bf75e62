"""Rendered customer notifications for the alert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import notify
from cardwatch.plans import alert_jobs


def high_value_alert_emails(spark: SparkSession, root: str) -> DataFrame:
    """One notification per high-value alert with a recipient."""
    return notify.render_high_value_messages(alert_jobs.high_value_alerts(spark, root))


def watchlist_alert_emails(spark: SparkSession, root: str) -> DataFrame:
    """One notification per watchlist alert with a recipient."""
    return notify.render_watchlist_messages(alert_jobs.watchlist_alerts(spark, root))
