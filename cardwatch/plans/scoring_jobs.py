"""Fraud rule evaluation and scoring over a raw table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import history, payloads, scoring, versions
from cardwatch.operators.scoring import RuleSettings
from cardwatch.plans.inputs import Layers
from cardwatch.schemas import PAYLOAD_COLUMNS

SETTINGS = RuleSettings()


def _flags(layers: Layers, settings: RuleSettings = SETTINGS) -> DataFrame:
    """Rule outcomes; the history reads the transactions twice, so jobs pass materialized layers."""
    return scoring.with_rule_flags(layers.transactions, versions.customers_current(layers.customers),
                                   layers.merchants, settings)


def _history(layers: Layers) -> DataFrame:
    return history.customer_history(layers.transactions, (30, 60), horizon_seconds=SETTINGS.horizon_seconds)


def previous_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with its customer's previous city, time and the gap in minutes."""
    h = _history(Layers(spark, root, materialize=True))
    return h.select("transaction_id", "customer_id", "transaction_timestamp", "city", "previous_city",
                    "previous_timestamp", (F.col("gap_seconds") / 60.0).alias("gap_minutes"))


def impossible_travel_hits(spark: SparkSession, root: str) -> DataFrame:
    """London transactions within the travel bound after the customer's previous one in Delhi."""
    s = SETTINGS
    h = _history(Layers(spark, root, materialize=True))
    hits = h.where((F.col("previous_city") == s.travel_from_city) & (F.col("city") == s.travel_to_city)
                   & (F.col("gap_seconds") <= s.travel_max_seconds))
    return hits.select("transaction_id", "customer_id", "previous_city", "city", "previous_timestamp",
                       "transaction_timestamp", (F.col("gap_seconds") / 60.0).alias("gap_minutes"))


def velocity_hits(spark: SparkSession, root: str) -> DataFrame:
    """Transactions preceded by at least five of the customer's within 30 seconds."""
    h = _history(Layers(spark, root, materialize=True))
    return h.where(F.col("earlier_in_30s") >= SETTINGS.velocity_min_earlier).select(
        "transaction_id", "customer_id", "transaction_timestamp", "earlier_in_30s")


def card_testing_hits(spark: SparkSession, root: str) -> DataFrame:
    """Small transactions preceded by at least three of the customer's within 60 seconds."""
    s = SETTINGS
    h = _history(Layers(spark, root, materialize=True))
    return h.where(F.col("amount").between(s.card_testing_min_amount, s.card_testing_max_amount)
                   & (F.col("earlier_in_60s") >= s.card_testing_min_earlier)).select(
        "transaction_id", "customer_id", "transaction_timestamp", "amount", "earlier_in_60s")


def transaction_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """The eight rule outcomes for every transaction."""
    return _flags(Layers(spark, root, materialize=True)).select(*scoring.FLAG_COLUMNS)


def scored_flags(spark: SparkSession, root: str) -> DataFrame:
    """Payload, rule outcomes, score and first reason in one frame."""
    flags = _flags(Layers(spark, root, materialize=True))
    return flags.select("*", *scoring.score_columns(SETTINGS))


def score_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its 0-100 fraud score and first fired rule."""
    return scored_flags(spark, root).select(*PAYLOAD_COLUMNS, "fraud_score", "fraud_reason")


def strongest_fraud_reason(spark: SparkSession, root: str) -> DataFrame:
    """Flagged transactions with score, first reason and the heaviest fired rule."""
    sf = scored_flags(spark, root)
    return sf.where(F.col("fraud_score") > 0).select(
        "transaction_id", "customer_id", "transaction_timestamp", "fraud_score", "fraud_reason",
        scoring.strongest_reason(SETTINGS).alias("strongest_reason"))


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per rule: weight, hits and first-reason hits."""
    return scoring.rule_hit_counts(scored_flags(spark, root), SETTINGS)


def publish_transaction_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Scored transactions encoded as topic records (key, JSON value without score)."""
    return payloads.encode_payloads(score_transactions(spark, root))
