"""The cleaned layers every job starts from, built lazily from a raw table folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import cleaning
from cardwatch.session import new_run_dir, pin_utc
from cardwatch.sources import tables
from cardwatch.sources.messages import land_messages
from cardwatch.sources.watchlist_files import land_watchlist_files


class Layers:
    """Raw, landed and cleaned DataFrames over one table folder.

    ``clock`` stamps ingestion, processing and alert times; it defaults to
    the query's current time.

    With ``materialize`` the cleaned transactions are written once as Parquet
    under the shared checkpoint folder and read back.  Jobs that use them in
    several branches (reports, scoring) then parse the topic records once
    instead of once per branch, the lineage is cut, and later stages read
    only the columns they need.
    """

    def __init__(self, spark: SparkSession, root: str, clock: Column | None = None,
                 materialize: bool = False):
        pin_utc(spark)
        self.spark = spark
        self.root = root
        self.clock = clock if clock is not None else F.current_timestamp()
        self.materialize = materialize

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        path = f"{new_run_dir(self.spark, 'layers')}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    # raw inputs
    @cached_property
    def card_messages(self) -> DataFrame:
        return tables.card_messages(self.spark, self.root)

    @cached_property
    def cardholders(self) -> DataFrame:
        return tables.cardholders(self.spark, self.root)

    @cached_property
    def merchants(self) -> DataFrame:
        return tables.merchants(self.spark, self.root)

    @cached_property
    def watchlist_sheet(self) -> DataFrame:
        return tables.watchlist_sheet(self.spark, self.root)

    @cached_property
    def watchlist_drops(self) -> DataFrame:
        return tables.watchlist_drops(self.spark, self.root)

    # landed (raw layer)
    @cached_property
    def raw_transactions(self) -> DataFrame:
        return land_messages(self.card_messages, self.clock)

    @cached_property
    def raw_watchlist(self) -> DataFrame:
        return land_watchlist_files(self.watchlist_drops, ingestion_time=self.clock)

    # cleaned layer
    @cached_property
    def transactions(self) -> DataFrame:
        if self.materialize:
            return self.transactions_with_record.drop("partition", "offset", "broker_timestamp")
        return cleaning.clean_transactions(self.raw_transactions)

    @cached_property
    def transactions_with_record(self) -> DataFrame:
        """Cleaned transactions with partition, offset and broker_timestamp of their record."""
        return self._stored("transactions",
                            cleaning.clean_transactions(self.raw_transactions, keep_record=True))

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.cardholders, self.clock)

    @cached_property
    def watchlist(self) -> DataFrame:
        return cleaning.clean_watchlist(self.raw_watchlist, self.clock)
