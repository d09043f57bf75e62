"""Raw and cleaned layers, their quality metrics and their versioned views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import census, cleaning, quality, versions
from cardwatch.operators.quality import CUSTOMER_RULES, TRANSACTION_RULES, WATCHLIST_RULES
from cardwatch.plans.inputs import Layers
from cardwatch.sources.messages import RAW_MESSAGE_COLUMNS
from cardwatch.sources.watchlist_files import LANDED_WATCHLIST_COLUMNS


def raw_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record with key and value as text and a landing time."""
    return Layers(spark, root).raw_transactions.select(*RAW_MESSAGE_COLUMNS)


def raw_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty watchlist file as a row of text columns with rescued fields and lineage."""
    return Layers(spark, root).raw_watchlist.select(*LANDED_WATCHLIST_COLUMNS)


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Parsed topic records that carry an id, a customer and an event time."""
    return Layers(spark, root).transactions.select(*cleaning.CLEAN_TRANSACTION_COLUMNS)


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Conformed customer records with an id and a positive age; every version kept."""
    return Layers(spark, root).customers


def clean_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Conformed watchlist entries with ids; every landed version kept."""
    return Layers(spark, root).watchlist.select(*cleaning.CLEAN_WATCHLIST_COLUMNS)


def transaction_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Failures per transaction rule, counted before anything is dropped."""
    layers = Layers(spark, root)
    return quality.quality_metrics(cleaning.parse_transactions(layers.raw_transactions), TRANSACTION_RULES)


def watchlist_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Failures per watchlist rule over the landed entries."""
    layers = Layers(spark, root)
    return quality.quality_metrics(cleaning.conform_watchlist(layers.raw_watchlist), WATCHLIST_RULES)


def customer_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Failures per customer rule over the raw customer records."""
    layers = Layers(spark, root)
    return quality.quality_metrics(cleaning.conform_customers(layers.cardholders), CUSTOMER_RULES)


def _layer_counts(entity: str, conformed: DataFrame, rules) -> DataFrame:
    kept = F.lit(True)
    for r in rules:
        if r.action == "drop":
            kept = kept & r.passes()
    return conformed.agg(F.count(F.lit(1)).alias("raw_rows"),
                         F.count_if(kept).alias("clean_rows")).select(
        F.lit(entity).alias("entity"), "raw_rows", F.col("clean_rows").cast("bigint").alias("clean_rows"),
        (F.col("raw_rows") - F.col("clean_rows")).cast("bigint").alias("dropped_rows"))


def layer_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Raw versus cleaned row counts per entity, one scan of each raw table."""
    layers = Layers(spark, root)
    return (_layer_counts("transactions", cleaning.parse_transactions(layers.raw_transactions),
                          TRANSACTION_RULES)
            .unionByName(_layer_counts("watchlist", cleaning.conform_watchlist(layers.raw_watchlist),
                                       WATCHLIST_RULES))
            .unionByName(_layer_counts("customers", cleaning.conform_customers(layers.cardholders),
                                       CUSTOMER_RULES)))


def payload_field_census(spark: SparkSession, root: str) -> DataFrame:
    """Top-level payload fields seen on the topic, with null and wrong-type counts."""
    return census.payload_field_census(Layers(spark, root).raw_transactions)


def watchlist_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """Field names and inferred types of the landed watchlist files."""
    return census.infer_json_schema(Layers(spark, root).watchlist_drops)


def deduplicated_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned transaction per id: the first delivered record."""
    return versions.deduplicate_transactions(Layers(spark, root).transactions_with_record)


def customers_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest valid version of each customer."""
    return versions.customers_current(Layers(spark, root).customers)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer version with its validity interval."""
    return versions.customer_history(Layers(spark, root).customers)


def watchlist_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed version of each watchlist entry."""
    return versions.watchlist_current(Layers(spark, root).watchlist)


def watchlist_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct version of each watchlist entry with its validity interval."""
    return versions.watchlist_history(Layers(spark, root).watchlist)
