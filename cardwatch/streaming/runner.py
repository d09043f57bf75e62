"""Running streaming queries as triggered, checkpointed runs.

A triggered run (``availableNow``) processes everything that is new since the
last committed micro-batch and stops; the checkpoint makes a restart resume
after the last commit, so no record is lost or written twice by a file sink.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def run_to_table(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                 query_name: str | None = None, on_progress: Callable | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table until all available input is processed.

    ``on_progress`` is called once with the progress of every micro-batch, in order.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start(path)
    if on_progress is None:
        query.awaitTermination()
        return query
    # Spark keeps the progress of the last 100 micro-batches only, so it is gathered while they run.
    batches, ended = {}, False
    try:
        while not ended:
            ended = query.awaitTermination(1)
            batches |= {p.batchId: p for p in query.recentProgress if p.batchId not in batches or p.numInputRows}
    finally:
        on_progress([batches[i] for i in sorted(batches)])
    return query


def run_foreach_batch(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      query_name: str | None = None) -> StreamingQuery:
    """Feed each micro-batch to ``handler(batch_df, batch_id)`` until all available input is processed."""
    writer = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    return query


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict]:
    """Path and options for streaming a table stored as one file or as a folder of files.

    A file stream source needs a folder; a table stored as a single file is
    read through its folder with a filter on the file name.
    """
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isFile():
        return at.getParent().toString(), {"pathGlobFilter": at.getName()}
    return path, {}


def table_stream(spark: SparkSession, path: str, like: DataFrame | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read newly appended rows of a Parquet table as a stream (schema taken from the stored table)."""
    schema = (like if like is not None else spark.read.parquet(path)).schema
    source, options = stream_source(spark, path)
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)
