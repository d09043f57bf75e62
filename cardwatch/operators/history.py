"""Per-customer transaction history without one task per customer.

The behavioural rules look at a customer's earlier transactions: the
previous one (city and time) and how many fell within the last 30 or 60
seconds.  A plain window partitioned by customer would send all of one
customer's rows to one task; a corporate customer holding a large share of
all rows would then stall the job.  Instead the history is split by time:

1. Rows are cut into (customer, time bucket) partitions.  Each row that lies
   within ``horizon`` of the end of its bucket is also copied into the next
   bucket as a *context* row.  Every look-back of at most ``horizon`` is thus
   answered inside one partition: the partition holds a contiguous stretch
   of the customer's history, and no row is lost or counted twice because
   context rows are used for look-back only and are dropped afterwards.
2. ``earlier_in_<s>s`` is the row's position in (time, id) order minus the
   number of rows stamped more than ``s`` seconds before it, both computed
   over the same sort.
3. The previous transaction of the first row of a bucket may be older than the
   horizon.  It is the last row of the customer's latest earlier bucket: a
   per-(customer, bucket) aggregate (one row per bucket, bounded by the time
   span rather than the data volume) lagged over buckets and joined back on
   the same (customer, bucket) key as the window, so the large side is not
   shuffled again.

History order is (transaction_timestamp, transaction_id); rows tied on both
are taken in an arbitrary but fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
DEFAULT_HORIZON_SECONDS = 1200


def customer_history(txns: DataFrame, lookbacks_seconds: tuple[int, ...] = (30, 60),
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Add ``previous_city``, ``previous_timestamp``, ``gap_seconds`` and ``earlier_in_<s>s`` columns.

    ``horizon_seconds`` must cover the longest look-back that must be exact:
    every ``lookbacks_seconds`` entry, and any gap a caller compares against
    (the previous row itself is always exact, whatever its age).
    """
    if max(lookbacks_seconds, default=0) > horizon_seconds:
        raise ValueError("every look-back must fit in the horizon")
    if bucket_seconds < horizon_seconds:
        raise ValueError("buckets must be at least as long as the horizon")
    bucket_us = bucket_seconds * 1_000_000
    horizon_us = horizon_seconds * 1_000_000

    ts_us = F.unix_micros(F.col("transaction_timestamp"))
    home = F.floor(ts_us / F.lit(bucket_us)).cast("bigint")
    staged = txns.withColumn("_ts_us", ts_us).withColumn("_home", home)
    near_end = F.col("_ts_us") >= (F.col("_home") + 1) * F.lit(bucket_us) - F.lit(horizon_us)
    expanded = staged.withColumn(
        "_bucket", F.explode(F.when(near_end, F.array(F.col("_home"), F.col("_home") + 1))
                             .otherwise(F.array(F.col("_home")))))

    keys = ["customer_id", "_bucket"]
    ordered = Window.partitionBy(*keys).orderBy("_ts_us", "transaction_id")
    seq = (expanded
           .withColumn("_pos", F.row_number().over(ordered))
           .withColumn("_prev", F.lag(F.struct(F.col("city").alias("city"),
                                               F.col("transaction_timestamp").alias("ts"))).over(ordered)))
    for s in lookbacks_seconds:
        older = (Window.partitionBy(*keys).orderBy("_ts_us")
                 .rangeBetween(Window.unboundedPreceding, -(s * 1_000_000) - 1))
        seq = seq.withColumn(f"earlier_in_{s}s",
                             (F.col("_pos") - 1 - F.count(F.lit(1)).over(older)).cast("bigint"))
    own = seq.where(F.col("_bucket") == F.col("_home"))

    # Last row of each (customer, bucket), and the last row of the customer's previous bucket.
    last_rows = staged.groupBy("customer_id", F.col("_home").alias("_bucket")).agg(
        F.max(F.struct(F.col("_ts_us"), F.col("transaction_id"), F.col("city").alias("city"),
                       F.col("transaction_timestamp").alias("ts"))).alias("_last"))
    by_bucket = Window.partitionBy("customer_id").orderBy("_bucket")
    carry = last_rows.select("customer_id", "_bucket",
                             F.lag("_last").over(by_bucket).alias("_carry"))

    joined = own.join(carry, keys, "left")
    prev = F.coalesce(F.col("_prev"), F.struct(F.col("_carry.city").alias("city"),
                                               F.col("_carry.ts").alias("ts")))
    out = (joined.withColumn("_p", prev)
           .withColumn("previous_city", F.col("_p.city"))
           .withColumn("previous_timestamp", F.col("_p.ts"))
           .withColumn("gap_seconds",
                       (F.unix_micros(F.col("transaction_timestamp"))
                        - F.unix_micros(F.col("previous_timestamp"))) / F.lit(1_000_000.0)))
    return out.drop("_p", "_prev", "_carry", "_pos", "_ts_us", "_home", "_bucket")
