"""Stable identifiers derived from record contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.functions.temporal import utc_text


def alert_id(transaction_id: Column, transaction_timestamp: Column) -> Column:
    """Lower-case hex MD5 of the transaction id followed directly by its UTC time text.

    The same transaction always yields the same id, so a re-run or a replayed
    micro-batch produces the same alert ids.
    """
    return F.md5(F.concat(transaction_id, utc_text(transaction_timestamp)))
