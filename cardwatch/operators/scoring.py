"""Weighted behavioural fraud rules.

Each rule maps a transaction, its customer's history, the customer's current
record and the merchant's flags to a boolean; a missing input makes a rule
false.  ``fraud_score`` is the sum of the weights of the rules that fire,
capped at 100; ``fraud_reason`` names the first rule that fired in rule
order, or ``NORMAL``.  Thresholds, weights and the travel route are
parameters (``RuleSettings``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.history import customer_history
from cardwatch.schemas import PAYLOAD_COLUMNS

# Rule names with their weights, in evaluation order.
DEFAULT_WEIGHTS = {
    "HIGH_VALUE_TRANSACTION": 40,
    "IMPOSSIBLE_TRAVEL": 50,
    "NEW_DEVICE": 20,
    "HIGH_RISK_MERCHANT": 25,
    "BLACKLISTED_MERCHANT": 60,
    "INTERNATIONAL_TRANSACTION": 25,
    "VELOCITY_FRAUD": 45,
    "CARD_TESTING": 30,
}

# Column name of each rule's outcome in the flags table.
RULE_FLAG_COLUMNS = {
    "HIGH_VALUE_TRANSACTION": "high_value",
    "IMPOSSIBLE_TRAVEL": "impossible_travel",
    "NEW_DEVICE": "new_device",
    "HIGH_RISK_MERCHANT": "high_risk_merchant",
    "BLACKLISTED_MERCHANT": "blacklisted_merchant",
    "INTERNATIONAL_TRANSACTION": "international",
    "VELOCITY_FRAUD": "velocity",
    "CARD_TESTING": "card_testing",
}


@dataclass(frozen=True)
class RuleSettings:
    high_value_amount: float = 100_000.0          # strictly above
    travel_from_city: str = "Delhi"
    travel_to_city: str = "London"
    travel_max_seconds: int = 20 * 60             # bound included
    velocity_window_seconds: int = 30
    velocity_min_earlier: int = 5
    card_testing_min_amount: float = 5.0
    card_testing_max_amount: float = 20.0
    card_testing_window_seconds: int = 60
    card_testing_min_earlier: int = 3
    high_risk_label: str = "HIGH"
    max_score: int = 100
    weights: dict = field(default_factory=lambda: dict(DEFAULT_WEIGHTS))

    @property
    def horizon_seconds(self) -> int:
        return max(self.travel_max_seconds, self.velocity_window_seconds,
                   self.card_testing_window_seconds)


FLAG_COLUMNS = ["transaction_id", "customer_id", "transaction_timestamp"] + list(RULE_FLAG_COLUMNS.values())


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def scoring_context(txns: DataFrame, current_customers: DataFrame, merchants: DataFrame,
                    settings: RuleSettings = RuleSettings(), bucket_seconds: int = 3600) -> DataFrame:
    """Transactions with their history, trusted device and merchant flags attached."""
    hist = customer_history(
        txns, (settings.velocity_window_seconds, settings.card_testing_window_seconds),
        bucket_seconds=max(bucket_seconds, settings.horizon_seconds),
        horizon_seconds=settings.horizon_seconds)
    k = current_customers.select("customer_id", "trusted_device_id",
                                 F.lit(True).alias("_customer_known"))
    m = merchants.select("merchant_id", "merchant_risk", "is_blacklisted")
    return hist.join(k, "customer_id", "left").join(m, "merchant_id", "left")


def rule_outcomes(ctx: DataFrame, settings: RuleSettings = RuleSettings()) -> list[Column]:
    """The eight rule columns, in rule order, each non-NULL boolean."""
    s = settings
    amount = F.col("amount")
    earlier_v = F.col(f"earlier_in_{s.velocity_window_seconds}s")
    earlier_c = F.col(f"earlier_in_{s.card_testing_window_seconds}s")
    outcomes = {
        "HIGH_VALUE_TRANSACTION": amount > s.high_value_amount,
        "IMPOSSIBLE_TRAVEL": (F.col("previous_city") == s.travel_from_city)
        & (F.col("city") == s.travel_to_city) & (F.col("gap_seconds") <= s.travel_max_seconds),
        "NEW_DEVICE": F.col("_customer_known")
        & ~F.col("device_id").eqNullSafe(F.col("trusted_device_id")),
        "HIGH_RISK_MERCHANT": F.col("merchant_risk") == s.high_risk_label,
        "BLACKLISTED_MERCHANT": F.col("is_blacklisted"),
        "INTERNATIONAL_TRANSACTION": F.col("is_international"),
        "VELOCITY_FRAUD": earlier_v >= s.velocity_min_earlier,
        "CARD_TESTING": amount.between(s.card_testing_min_amount, s.card_testing_max_amount)
        & (earlier_c >= s.card_testing_min_earlier),
    }
    return [_true(outcomes[name]).alias(RULE_FLAG_COLUMNS[name]) for name in DEFAULT_WEIGHTS]


def with_rule_flags(txns: DataFrame, current_customers: DataFrame, merchants: DataFrame,
                    settings: RuleSettings = RuleSettings()) -> DataFrame:
    """Transactions (payload columns) with the eight rule outcome columns."""
    ctx = scoring_context(txns, current_customers, merchants, settings)
    return ctx.select(*PAYLOAD_COLUMNS, *rule_outcomes(ctx, settings))


def score_columns(settings: RuleSettings = RuleSettings()) -> list[Column]:
    """``fraud_score`` and ``fraud_reason`` over a frame carrying the rule columns."""
    names = list(DEFAULT_WEIGHTS)
    total = sum((F.when(F.col(RULE_FLAG_COLUMNS[n]), F.lit(int(settings.weights[n]))).otherwise(F.lit(0))
                 for n in names), F.lit(0))
    reason = F.coalesce(*[F.when(F.col(RULE_FLAG_COLUMNS[n]), F.lit(n)) for n in names], F.lit("NORMAL"))
    return [F.least(total, F.lit(settings.max_score)).cast("int").alias("fraud_score"),
            reason.alias("fraud_reason")]


def strongest_reason(settings: RuleSettings = RuleSettings()) -> Column:
    """The fired rule with the largest weight; the earlier rule wins on equal weights."""
    names = list(DEFAULT_WEIGHTS)
    by_weight = sorted(names, key=lambda n: -settings.weights[n])  # stable: rule order on ties
    return F.coalesce(*[F.when(F.col(RULE_FLAG_COLUMNS[n]), F.lit(n)) for n in by_weight])


def rule_hit_counts(scored_flags: DataFrame, settings: RuleSettings = RuleSettings()) -> DataFrame:
    """Per rule: weight, rows where it fired, and rows where it was the first reason."""
    names = list(DEFAULT_WEIGHTS)
    aggs = []
    for i, n in enumerate(names):
        aggs.append(F.count_if(F.col(RULE_FLAG_COLUMNS[n])).alias(f"h{i}"))
        aggs.append(F.count_if(F.col("fraud_reason") == n).alias(f"f{i}"))
    totals = scored_flags.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(int(settings.weights[n])).alias("weight"),
                              F.col(f"h{i}").cast("bigint").alias("hits"),
                              F.col(f"f{i}").cast("bigint").alias("first_reason_hits"))
                     for i, n in enumerate(names)])
    return totals.select(F.inline(rows))
