"""Record layouts of the monitored system.

Field names and their order are part of the external interface (topic
payloads, watchlist files and the output tables), so they are listed here
once and reused by every operator.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# The 16 fields of one transaction payload on the topic, in wire order, with
# their payload type: "string", "number" (amount), "boolean" (is_international)
# or "timestamp" (ISO-8601 text on the wire).
PAYLOAD_FIELDS = [
    ("transaction_id", "string"),
    ("customer_id", "string"),
    ("card_number", "string"),
    ("merchant_id", "string"),
    ("merchant_name", "string"),
    ("merchant_category", "string"),
    ("amount", "number"),
    ("currency", "string"),
    ("transaction_type", "string"),
    ("payment_channel", "string"),
    ("device_id", "string"),
    ("city", "string"),
    ("country", "string"),
    ("transaction_timestamp", "timestamp"),
    ("is_international", "boolean"),
    ("status", "string"),
]
PAYLOAD_COLUMNS = [name for name, _ in PAYLOAD_FIELDS]

# Layout of one record read from the transaction topic.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

# The 13 columns of a watchlist entry, as in the source sheet and its files.
WATCHLIST_FIELDS = [
    "watchlist_id", "entity_id", "watch_type", "effective_from", "action", "status",
    "risk_level", "reason_code", "reason_description", "reported_by", "reported_source",
    "city", "country",
]

# Layout of the landing-folder listing: one row per watchlist file.
WATCHLIST_DROP_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("modified_at", TimestampType()),
    StructField("size_bytes", LongType()),
    StructField("content", StringType()),
])

# Raw customer record columns from the change feed, in order.
CUSTOMER_COLUMNS = [
    "customer_id", "card_number", "card_type", "first_name", "last_name", "email", "age",
    "gender", "city", "country", "state", "account_open_date", "annual_income",
    "transaction_limit", "risk_score", "customer_segment", "preferred_spending_min",
    "preferred_spending_max", "preferred_city", "preferred_country", "trusted_device_id",
    "update_timestamp",
]
CUSTOMER_STRING_COLUMNS = [
    "customer_id", "card_number", "card_type", "first_name", "last_name", "email", "gender",
    "city", "country", "state", "account_open_date", "customer_segment", "preferred_city",
    "preferred_country", "trusted_device_id",
]

# Output layouts that several operators share.
HIGH_VALUE_ALERT_COLUMNS = [
    "alert_id", "transaction_id", "customer_id", "transaction_card_number", "amount", "currency",
    "transaction_timestamp", "transaction_type", "transaction_status", "merchant_id",
    "merchant_name", "merchant_category", "transaction_city", "transaction_country",
    "is_international", "payment_channel", "device_id", "customer_full_name",
    "customer_first_name", "customer_last_name", "customer_email", "customer_city",
    "customer_country", "customer_card_number", "customer_risk_score", "transaction_limit",
    "annual_income", "amount_over_limit", "percent_over_limit", "alert_timestamp",
]

WATCHLIST_ALERT_COLUMNS = [
    "transaction_id", "customer_id", "card_number", "amount", "currency", "merchant_name",
    "merchant_category", "transaction_timestamp", "transaction_city", "transaction_country",
    "payment_channel", "device_id", "is_international", "customer_full_name", "customer_email",
    "customer_city", "customer_country", "transaction_limit", "customer_risk_score",
    "watchlist_id", "watchlist_risk_level", "watchlist_reason_code",
    "watchlist_reason_description", "watchlist_action", "watchlist_effective_from",
    "watchlist_status", "amount_over_limit", "percent_over_limit", "alert_timestamp",
]
