"""Customer, daily and category reports over a raw table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import alerts, reports, versions
from cardwatch.plans.inputs import Layers


def _as_of(as_of: dt.date | str | None) -> Column | None:
    if as_of is None:
        return None
    return F.lit(str(as_of)).cast("date")


def _alerts(layers: Layers) -> tuple[DataFrame, DataFrame]:
    hv = alerts.high_value_alerts(layers.transactions, layers.customers, layers.clock)
    # Reports need hardly more than the ids of customers.  Spark judges these few columns by their share of the
    # compressed files, far below their size in memory, and would send all customers to every task through the driver.
    wl = alerts.watchlist_alerts(layers.transactions, layers.watchlist, layers.customers.hint("merge"), layers.clock)
    return hv, wl


def customer_risk_profile(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One profile per customer row with activity, alert totals, account age and risk tier."""
    layers = Layers(spark, root, materialize=True)
    hv, wl = _alerts(layers)
    return reports.customer_risk_profile(layers.customers, layers.transactions, hv, wl, _as_of(as_of))


def customer_risk_profile_current(spark: SparkSession, root: str,
                                  as_of: dt.date | str | None = None) -> DataFrame:
    """One profile per customer, built on current customer records."""
    layers = Layers(spark, root, materialize=True)
    current = versions.customers_current(layers.customers)
    hv = alerts.high_value_alerts(layers.transactions, current, layers.clock)
    wl = alerts.watchlist_alerts(layers.transactions, layers.watchlist, current, layers.clock)
    return reports.customer_risk_profile(current, layers.transactions, hv, wl, _as_of(as_of))


def risk_tier_counts(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Profiles and distinct customers per risk tier."""
    return reports.risk_tier_counts(customer_risk_profile(spark, root, as_of))


def daily_transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per UTC day: volumes, splits, status and channel counts, and alert totals."""
    layers = Layers(spark, root, materialize=True)
    hv, wl = _alerts(layers)
    return reports.daily_summary(layers.transactions, hv, wl)


def fraud_trends_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist alert trends per day and merchant category."""
    layers = Layers(spark, root)
    _, wl = _alerts(layers)
    return reports.category_trends(wl)


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer transaction counts, amounts and diversity."""
    return reports.customer_activity(Layers(spark, root).transactions)


def customer_alert_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer alert totals for customers with any alert."""
    hv, wl = _alerts(Layers(spark, root, materialize=True))
    return reports.customer_alert_totals(hv, wl)


def daily_unique_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per-day transaction count with sketched distinct customers and merchants."""
    return reports.daily_unique_counts_approx(Layers(spark, root).transactions)


def category_trends_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per day and category: exact alert count, sketched distinct customers, cards and countries."""
    _, wl = _alerts(Layers(spark, root))
    return reports.category_trends_approx(wl)


def customer_unique_merchants_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: exact transaction count, sketched distinct merchants and countries."""
    return reports.customer_unique_merchants_approx(Layers(spark, root).transactions)
