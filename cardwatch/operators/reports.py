"""Customer, daily and merchant-category reports.

Every report aggregates each source first and joins the aggregates
afterwards, so joins see one row per key and never fan out.  Aggregations run
partially on every partition before the shuffle.  Distinct counts are exact;
Spark expands them into (key, value) groups hashed on both columns, so one
heavy customer or day is spread over many tasks.  The ``*_approx`` variants
use mergeable HLL sketches for the distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.temporal import event_date
from cardwatch.functions.text import full_name

# Labels counted by the daily breakdowns; matched exactly, case-sensitively.
STATUS_LABELS = {"completed": "completed", "failed": "failed"}
CHANNEL_LABELS = {"online": "online", "pos": "pos", "mobile": "mobile", "atm": "ATM"}
# Watchlist risk levels counted by the category report, matched exactly.
RISK_LEVEL_LABELS = {"high": "HIGH", "medium": "MEDIUM", "low": "LOW"}


def _is_true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def customer_activity(txns: DataFrame) -> DataFrame:
    """Per customer: row count, amount sum/mean/max, distinct merchants and countries, international count."""
    return txns.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_transaction_amount"),
        F.avg("amount").alias("avg_transaction_amount"),
        F.max("amount").alias("max_transaction_amount"),
        F.count_distinct("merchant_name").alias("unique_merchants"),
        F.count_distinct("country").alias("unique_countries"),
        F.count_if(_is_true(F.col("is_international"))).alias("international_transaction_count"),
    )


def high_value_totals(high_value_alerts: DataFrame) -> DataFrame:
    return high_value_alerts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("high_value_alert_count"),
        F.sum("amount").alias("high_value_total_amount"),
        F.max("amount").alias("high_value_max_amount"),
    )


def watchlist_totals(watchlist_alerts: DataFrame) -> DataFrame:
    return watchlist_alerts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("fraud_alert_count"),
        F.sum("amount").alias("total_fraud_amount"),
        F.count_distinct("watchlist_id").alias("unique_watchlist_hits"),
    )


def customer_alert_totals(high_value_alerts: DataFrame, watchlist_alerts: DataFrame) -> DataFrame:
    """Per customer with any alert: high-value and watchlist totals; NULL for a side without alerts."""
    hv = high_value_totals(high_value_alerts.where(F.col("customer_id").isNotNull()))
    wl = watchlist_totals(watchlist_alerts.where(F.col("customer_id").isNotNull()))
    return hv.join(wl, "customer_id", "full").select(
        "customer_id", "high_value_alert_count", "high_value_total_amount", "high_value_max_amount",
        "fraud_alert_count", "total_fraud_amount", "unique_watchlist_hits")


def risk_tier(risk_score: Column, fraud_alert_count: Column, high_value_alert_count: Column,
              high_score: float = 80, medium_score: float = 50, medium_high_value_alerts: int = 2) -> Column:
    """HIGH, MEDIUM or LOW; a NULL input never meets a test."""
    high = _is_true(risk_score >= high_score) | _is_true(fraud_alert_count >= 1)
    medium = _is_true(risk_score >= medium_score) | _is_true(high_value_alert_count > medium_high_value_alerts)
    return F.when(high, "HIGH").when(medium, "MEDIUM").otherwise("LOW")


PROFILE_COLUMNS = [
    "customer_id", "customer_full_name", "customer_email", "customer_segment", "age", "gender",
    "city", "country", "card_type", "account_age_days", "annual_income", "transaction_limit",
    "risk_score", "total_transactions", "total_transaction_amount", "avg_transaction_amount",
    "max_transaction_amount", "unique_merchants", "unique_countries",
    "international_transaction_count", "high_value_alert_count", "high_value_total_amount",
    "high_value_max_amount", "fraud_alert_count", "total_fraud_amount", "unique_watchlist_hits",
    "risk_tier",
]


def customer_risk_profile(customers: DataFrame, txns: DataFrame, high_value_alerts: DataFrame,
                          watchlist_alerts: DataFrame, as_of: Column | None = None) -> DataFrame:
    """One row per customer row: demographics, activity, alert totals, account age and risk tier."""
    as_of = as_of if as_of is not None else F.current_date()
    activity = customer_activity(txns)
    hv = high_value_totals(high_value_alerts)
    wl = watchlist_totals(watchlist_alerts)
    joined = (customers.join(activity, "customer_id", "left")
              .join(hv, "customer_id", "left")
              .join(wl, "customer_id", "left"))
    return joined.select(
        "customer_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_full_name"),
        F.col("email").alias("customer_email"),
        "customer_segment", "age", "gender", "city", "country", "card_type",
        F.datediff(as_of, F.col("account_open_date")).alias("account_age_days"),
        "annual_income", "transaction_limit", "risk_score",
        "total_transactions", "total_transaction_amount", "avg_transaction_amount",
        "max_transaction_amount", "unique_merchants", "unique_countries",
        "international_transaction_count", "high_value_alert_count", "high_value_total_amount",
        "high_value_max_amount", "fraud_alert_count", "total_fraud_amount", "unique_watchlist_hits",
        risk_tier(F.col("risk_score"), F.col("fraud_alert_count"),
                  F.col("high_value_alert_count")).alias("risk_tier"),
    )


def risk_tier_counts(profile: DataFrame) -> DataFrame:
    """Profiles and distinct customers per risk tier."""
    return profile.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_distinct("customer_id").alias("distinct_customers"))


def _flag_count(cond: Column) -> Column:
    return F.count_if(_is_true(cond))


def _flag_volume(cond: Column, amount: Column) -> Column:
    return F.sum(F.when(_is_true(cond), amount).otherwise(F.lit(0.0)))


def daily_activity(txns: DataFrame) -> DataFrame:
    """Per UTC day: volumes, diversity, international/domestic split, status and channel counts."""
    intl = F.col("is_international")
    status, channel, amount = F.col("status"), F.col("payment_channel"), F.col("amount")
    return txns.groupBy(event_date(F.col("transaction_timestamp")).alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(amount).alias("total_volume"),
        F.avg(amount).alias("avg_transaction_amount"),
        F.max(amount).alias("max_transaction_amount"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("merchant_name").alias("unique_merchants"),
        _flag_count(intl).alias("international_transaction_count"),
        _flag_volume(intl, amount).alias("international_transaction_volume"),
        _flag_count(~intl).alias("domestic_transaction_count"),
        _flag_volume(~intl, amount).alias("domestic_transaction_volume"),
        _flag_count(status == STATUS_LABELS["completed"]).alias("completed_transaction_count"),
        _flag_count(status == STATUS_LABELS["failed"]).alias("failed_transaction_count"),
        _flag_count(channel == CHANNEL_LABELS["online"]).alias("online_transaction_count"),
        _flag_count(channel == CHANNEL_LABELS["pos"]).alias("pos_transaction_count"),
        _flag_count(channel == CHANNEL_LABELS["mobile"]).alias("mobile_transaction_count"),
        _flag_count(channel == CHANNEL_LABELS["atm"]).alias("atm_transaction_count"),
    )


def daily_watchlist_totals(watchlist_alerts: DataFrame) -> DataFrame:
    return watchlist_alerts.groupBy(
        event_date(F.col("transaction_timestamp")).alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("fraud_alert_count"),
        F.sum("amount").alias("fraud_transaction_volume"),
        F.count_distinct("customer_id").alias("fraud_affected_customers"))


def daily_high_value_totals(high_value_alerts: DataFrame) -> DataFrame:
    return high_value_alerts.groupBy(
        event_date(F.col("transaction_timestamp")).alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("high_value_alert_count"),
        F.sum("amount").alias("high_value_transaction_volume"))


DAILY_SUMMARY_COLUMNS = [
    "transaction_date", "total_transactions", "total_volume", "avg_transaction_amount",
    "max_transaction_amount", "unique_customers", "unique_merchants",
    "international_transaction_count", "international_transaction_volume",
    "domestic_transaction_count", "domestic_transaction_volume", "completed_transaction_count",
    "failed_transaction_count", "online_transaction_count", "pos_transaction_count",
    "mobile_transaction_count", "atm_transaction_count", "fraud_alert_count",
    "fraud_transaction_volume", "fraud_affected_customers", "high_value_alert_count",
    "high_value_transaction_volume",
]


def daily_summary(txns: DataFrame, high_value_alerts: DataFrame, watchlist_alerts: DataFrame) -> DataFrame:
    """One row per day with transactions, ascending, with the day's alert totals (NULL if none)."""
    return (daily_activity(txns)
            .join(daily_watchlist_totals(watchlist_alerts), "transaction_date", "left")
            .join(daily_high_value_totals(high_value_alerts), "transaction_date", "left")
            .select(*DAILY_SUMMARY_COLUMNS)
            .orderBy("transaction_date"))


def category_trends(watchlist_alerts: DataFrame) -> DataFrame:
    """Watchlist alerts per (UTC day, merchant category), ordered by day then category (NULLs first)."""
    risk = F.col("watchlist_risk_level")
    return (watchlist_alerts
            .groupBy(event_date(F.col("transaction_timestamp")).alias("alert_date"), "merchant_category")
            .agg(F.count(F.lit(1)).alias("fraud_alert_count"),
                 F.sum("amount").alias("total_fraud_amount"),
                 F.avg("amount").alias("avg_fraud_amount"),
                 F.max("amount").alias("max_fraud_amount"),
                 F.count_distinct("customer_id").alias("unique_customers_affected"),
                 F.count_distinct("card_number").alias("unique_cards_flagged"),
                 F.count_distinct("transaction_country").alias("unique_countries"),
                 _flag_count(risk == RISK_LEVEL_LABELS["high"]).alias("high_risk_count"),
                 _flag_count(risk == RISK_LEVEL_LABELS["medium"]).alias("medium_risk_count"),
                 _flag_count(risk == RISK_LEVEL_LABELS["low"]).alias("low_risk_count"),
                 F.sum("amount_over_limit").alias("total_amount_over_limit"),
                 F.avg("percent_over_limit").alias("avg_percent_over_limit"))
            .orderBy(F.col("alert_date").asc_nulls_first(), F.col("merchant_category").asc_nulls_first()))


# HLL sketch precision (log2 of the register count) for approximate distinct
# counts: 2^14 registers give a relative standard error near 0.8%, so a 5%
# bound holds with wide margin; small sets are counted exactly in the
# sketch's list mode.
SKETCH_LG_K = 14


def approx_distinct(col: str) -> Column:
    """Approximate distinct count of non-NULL values; 0 when there are none.

    Sketches ignore empty text, so every value gets a first letter.
    """
    value = F.concat(F.lit("v"), F.col(col))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_LG_K)), F.lit(0)).cast("bigint")


def daily_unique_counts_approx(txns: DataFrame) -> DataFrame:
    return txns.groupBy(event_date(F.col("transaction_timestamp")).alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        approx_distinct("customer_id").alias("approx_unique_customers"),
        approx_distinct("merchant_name").alias("approx_unique_merchants"))


def category_trends_approx(watchlist_alerts: DataFrame) -> DataFrame:
    return (watchlist_alerts
            .groupBy(event_date(F.col("transaction_timestamp")).alias("alert_date"), "merchant_category")
            .agg(F.count(F.lit(1)).alias("fraud_alert_count"),
                 approx_distinct("customer_id").alias("approx_customers"),
                 approx_distinct("card_number").alias("approx_cards"),
                 approx_distinct("transaction_country").alias("approx_countries")))


def customer_unique_merchants_approx(txns: DataFrame) -> DataFrame:
    return txns.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        approx_distinct("merchant_name").alias("approx_unique_merchants"),
        approx_distinct("country").alias("approx_unique_countries"))
