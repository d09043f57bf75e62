"""Reviews of the watchlist, the merchant list and the score against recorded transactions.

Transactions are first counted by the keys that take part in a match, which happens
on every partition before the shuffle.  Joins then see one row per key, so a card,
customer or merchant with a large share of all transactions weighs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HIGH_SCORE, MEDIUM_SCORE = 80, 50

#: Transaction column that each type of watchlist entry names.
WATCHED_COLUMNS = {"CARD": "card_number", "ACCOUNT": "customer_id", "DEVICE": "device_id"}


def watchlist_entry_hits(entries: DataFrame, txns: DataFrame) -> DataFrame:
    """Per watchlist entry, the transactions of the card, customer or device that it names; zero counts if none."""
    watched = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
                        for kind, column in WATCHED_COLUMNS.items()])
    used = (txns.select(F.inline(watched), F.col("customer_id").alias("customer"), "amount", "transaction_timestamp")
            .where("id is not null").groupBy("kind", "id", "customer")
            .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"),
                 F.min("transaction_timestamp").alias("first"), F.max("transaction_timestamp").alias("last"))
            .groupBy("kind", "id")
            .agg(F.sum("n").alias("n"), F.count("customer").alias("customers"), F.sum("amount").alias("amount"),
                 F.min("first").alias("first"), F.max("last").alias("last")))
    return entries.join(used, (F.upper("watch_type") == F.col("kind")) & (F.col("entity_id") == F.col("id")), "left").select(
        "watchlist_id", "entity_id", "watch_type", "status", "action",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("hit_transactions"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("hit_customers"),
        F.col("amount").alias("hit_amount"), F.col("first").alias("first_hit"), F.col("last").alias("last_hit"))


def common_purchase_points(txns: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per merchant, how many cards had been used there before they were listed, and the lift over all cards.

    Transactions of a card from its listing on are left out, since they can't have led to it.
    """
    used = (txns.where("card_number is not null and merchant_id is not null").groupBy("merchant_id", "card_number")
            .agg(F.min("transaction_timestamp").alias("first_used")))
    listed = watchlist.groupBy("entity_id").agg(F.min("source_file_modified_time").alias("listed_at"))
    used = (used.join(listed, F.col("card_number") == F.col("entity_id"), "left")
            .where("listed_at is null or first_used < listed_at")
            .select("merchant_id", "card_number", F.col("listed_at").isNotNull().alias("listed")))
    overall = (used.groupBy("card_number").agg(F.max("listed").alias("listed"))
               .select(F.count_if("listed") / F.count("*")).scalar())
    return (used.groupBy("merchant_id").agg(F.count("*").alias("cards"), F.count_if("listed").alias("listed_cards"))
            .withColumn("listed_share", F.col("listed_cards") / F.col("cards"))
            .withColumn("lift", F.try_divide("listed_share", overall)))


def score_cutoff_evaluation(scored: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per score as cut-off: transactions flagged, those of listed cards among them, precision and recall."""
    cards = watchlist.select(F.col("entity_id").alias("listed")).where("listed is not null").distinct()
    by_score = (scored.groupBy("card_number", "fraud_score").agg(F.count("*").alias("n"))
                .join(cards, F.col("card_number") == F.col("listed"), "left")
                .groupBy(F.col("fraud_score").alias("cutoff"))
                .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("listed").isNotNull(), F.col("n")).otherwise(0)).alias("hits")))
    # At most one row per score from 0 to 100 is left here.
    upward, whole = Window.orderBy(F.desc("cutoff")), Window.partitionBy()
    return by_score.select("cutoff", F.sum("n").over(upward).alias("flagged"), F.sum("hits").over(upward).alias("listed_flagged"),
                           F.sum("hits").over(whole).alias("_all")).select(
        "cutoff", "flagged", "listed_flagged", (F.col("listed_flagged") / F.col("flagged")).alias("precision"),
        F.try_divide("listed_flagged", "_all").alias("recall"))


def merchant_risk_summary(merchants: DataFrame, scored: DataFrame, high_value_alerts: DataFrame,
                          watchlist: DataFrame, customers: DataFrame) -> DataFrame:
    """Per merchant: alerts, score distribution and blacklist hits beside its risk label.

    ``scored`` carries the rule outcomes and the score.  A watchlisted card raises one alert for each
    of its entries and each customer row, or one where the customer is unknown; these are counted, not built.
    """
    score = F.col("fraud_score")
    scores = scored.groupBy("merchant_id").agg(
        F.count("*").alias("total_transactions"), F.avg(score).alias("avg_fraud_score"), F.max(score).alias("max_fraud_score"),
        F.count_if(score >= HIGH_SCORE).alias("high_score_count"),
        F.count_if((score >= MEDIUM_SCORE) & (score < HIGH_SCORE)).alias("medium_score_count"),
        F.count_if(score < MEDIUM_SCORE).alias("low_score_count"), F.count_if("blacklisted_merchant").alias("blacklist_hits"))
    over_limit = high_value_alerts.groupBy("merchant_id").agg(F.count("*").alias("high_value_alert_count"))
    entries = watchlist.groupBy("entity_id").agg(F.count("*").alias("entries"))
    rows = customers.groupBy(F.col("customer_id").alias("customer")).agg(F.count("*").alias("rows"))
    listed = (scored.groupBy("merchant_id", "card_number", "customer_id").agg(F.count("*").alias("n"))
              .join(entries, F.col("card_number") == F.col("entity_id"))
              .join(rows, F.col("customer_id") == F.col("customer"), "left")
              .groupBy("merchant_id").agg(F.sum(F.col("n") * F.col("entries") * F.coalesce("rows", F.lit(1))).alias("fraud_alert_count")))
    joined = merchants.join(scores, "merchant_id", "left").join(over_limit, "merchant_id", "left").join(listed, "merchant_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return joined.select(
        "merchant_id", "merchant_name", "merchant_category", "merchant_risk", "is_blacklisted", count("total_transactions"),
        count("high_value_alert_count"), count("fraud_alert_count"), "avg_fraud_score", "max_fraud_score",
        count("high_score_count"), count("medium_score_count"), count("low_score_count"), count("blacklist_hits"))
