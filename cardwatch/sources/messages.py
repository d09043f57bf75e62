"""Transaction topic records: subscription and landing.

Landing keeps every record exactly as delivered -- repeats and redeliveries
included -- with key and value decoded to text and the time it was written.
Parsing happens later, in ``operators.cleaning``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.schemas import MESSAGE_SCHEMA

RAW_MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp",
                       "ingestion_timestamp"]


def kafka_options(servers: str, topic: str, username: str, password: str,
                  max_offsets_per_trigger: int = 100, starting_offsets: str = "latest") -> dict:
    """Options for subscribing to the transaction topic over SASL_SSL with PLAIN credentials."""
    jaas = ("org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{username}" password="{password}";')
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": jaas,
    }


def kafka_stream(spark: SparkSession, servers: str, topic: str, username: str, password: str,
                 max_offsets_per_trigger: int = 100) -> DataFrame:
    """Subscribe to the topic as a stream (needs the Kafka connector on the classpath)."""
    opts = kafka_options(servers, topic, username, password, max_offsets_per_trigger)
    return (spark.readStream.format("kafka").options(**opts).load()
            .select("key", "value", "topic", "partition", "offset", "timestamp"))


def record_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records stored as Parquet files (the topic's record layout), read as a stream.

    Used where no broker is reachable: a folder or glob of files with the
    record schema replaces the subscription.  Each file is read once.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def land_messages(messages: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """Decode key and value to UTF-8 text and stamp the landing time; nothing is dropped."""
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
        stamp.alias("ingestion_timestamp"),
    )
