"""Alert tables computed in batch over a raw table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import alerts, versions
from cardwatch.plans.inputs import Layers


def high_value_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions reaching their customer's limit, one alert per matching customer row."""
    layers = Layers(spark, root)
    return alerts.high_value_alerts(layers.transactions, layers.customers, layers.clock)


def watchlist_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions made with a watchlisted card, one alert per matching entry and customer row."""
    layers = Layers(spark, root)
    return alerts.watchlist_alerts(layers.transactions, layers.watchlist, layers.customers, layers.clock)


def watchlist_alerts_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist alerts counting only entries whose file landed by the record's broker time."""
    layers = Layers(spark, root)
    return alerts.watchlist_alerts(layers.transactions_with_record, layers.watchlist,
                                   layers.customers, layers.clock, arrival_column="broker_timestamp")


def deduplicated_high_value_alerts(spark: SparkSession, root: str) -> DataFrame:
    """High-value alerts over deduplicated transactions: a redelivered record alerts once."""
    layers = Layers(spark, root)
    txns = versions.deduplicate_transactions(layers.transactions_with_record)
    return alerts.high_value_alerts(txns, layers.customers, layers.clock)


def deduplicated_watchlist_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist alerts over deduplicated transactions: once per record and matching entry."""
    layers = Layers(spark, root)
    txns = versions.deduplicate_transactions(layers.transactions_with_record)
    return alerts.watchlist_alerts(txns, layers.watchlist, layers.customers, layers.clock)


def watchlist_alerts_current_entries(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist alerts against each entry's current version only."""
    layers = Layers(spark, root)
    return alerts.watchlist_alerts(layers.transactions, versions.watchlist_current(layers.watchlist),
                                   layers.customers, layers.clock)


def high_value_alerts_current_customers(spark: SparkSession, root: str) -> DataFrame:
    """High-value alerts judged against each customer's current record."""
    layers = Layers(spark, root)
    return alerts.high_value_alerts(layers.transactions, versions.customers_current(layers.customers),
                                    layers.clock)
