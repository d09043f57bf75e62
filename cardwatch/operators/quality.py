"""Named data-quality rules ("expectations").

A rule is a boolean predicate with an action: ``drop`` removes failing rows,
``warn`` keeps them and only counts them.  A predicate that is NULL counts as
a failure.  Metrics are computed in one aggregation pass (partial aggregation
on every partition, one tiny shuffle), and on streams the same counts can be
attached with ``observe``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str  # Spark SQL boolean expression over the cleaned columns
    action: str     # "drop" or "warn"

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


TRANSACTION_RULES = [
    Rule("valid_transaction_id", "transaction_id IS NOT NULL", "drop"),
    Rule("valid_customer_id", "customer_id IS NOT NULL", "drop"),
    Rule("valid_timestamp", "transaction_timestamp IS NOT NULL", "drop"),
    Rule("valid_amount", "amount > 0", "warn"),
    Rule("valid_currency", "currency IS NOT NULL", "warn"),
]

WATCHLIST_RULES = [
    Rule("valid_watchlist_id", "watchlist_id IS NOT NULL", "drop"),
    Rule("valid_entity_id", "entity_id IS NOT NULL", "drop"),
    Rule("valid_effective_from", "effective_from IS NOT NULL", "warn"),
]

CUSTOMER_RULES = [
    Rule("valid_customer_id", "customer_id IS NOT NULL", "drop"),
    Rule("valid_age", "age IS NOT NULL AND age > 0", "drop"),
    Rule("valid_email", "email IS NOT NULL", "warn"),
    Rule("valid_card_number", "card_number IS NOT NULL", "warn"),
]


def keep_valid(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Remove rows failing any ``drop`` rule."""
    cond = F.lit(True)
    for rule in rules:
        if rule.action == "drop":
            cond = cond & rule.passes()
    return df.where(cond)


def failed_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows failing any ``drop`` rule, with the names of those rules in ``failed_rules``, joined by commas."""
    names = F.concat_ws(",", *[F.when(~r.passes(), r.name) for r in rules if r.action == "drop"])
    return df.withColumn("failed_rules", names).where(F.col("failed_rules") != "")


def failure_counts(rules: list[Rule]) -> list[Column]:
    """Aggregate expressions counting each rule's failures; usable in ``agg`` and ``observe``."""
    return [F.count_if(~rule.passes()).alias(rule.name) for rule in rules]


def quality_metrics(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule, action, checked_rows (all rows) and failed_rows.

    Every rule is evaluated on every row before anything is dropped, so one
    row may fail several rules.
    """
    totals = df.agg(F.count(F.lit(1)).alias("_checked"), *failure_counts(rules))
    rows = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 F.col("_checked").alias("checked_rows"),
                 F.col(r.name).cast("bigint").alias("failed_rows"))
        for r in rules])
    return totals.select(F.inline(rows))
