"""Writers and readers for report, dimension and export tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def refresh_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite a report stored by day (one folder per value of ``partition_column``)."""
    df.write.mode("overwrite").partitionBy(partition_column).parquet(path)


def refresh_clustered(df: DataFrame, path: str, key: str) -> None:
    """Overwrite a table with rows range-partitioned and sorted by ``key``.

    Each file then covers a narrow key range, so Parquet min/max statistics
    let lookups by key skip most files.
    """
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table or file exists at ``path``, in any store that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


# Tables that change in parts.  Each run adds the parts that it recomputed (days, key buckets) in a folder
# of its own, and readers take every part from the newest run that has it.  So an
# unchanged part is neither read nor written, readers never meet half a part, and a run that fails leaves the table as it was.

def write_parts(df: DataFrame, path: str, run: int, part: str) -> None:
    """Store the parts of a table that run number ``run`` recomputed; ``part`` is the column that tells them apart."""
    df.hint("rebalance", part).write.mode("overwrite").partitionBy(part).parquet(f"{path}/run={run}")


def read_parts(spark: SparkSession, path: str, part: str, only: Sequence | None = None, before: int | None = None) -> DataFrame:
    """Every part of a table as its newest run left it; ``only`` names the parts to read, ``before`` a run to look back from."""
    stored = spark.read.parquet(path)
    if before is not None:
        stored = stored.where(F.col("run") < before)
    if only is not None:
        stored = stored.where(F.col(part).isin(list(only)))
    newest = stored.groupBy(part).agg(F.max("run").alias("run"))
    return stored.join(F.broadcast(newest), [part, "run"]).drop("run")
