"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in so many is held out of all fitting.
FOLDS = 5


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the documents that no model is fitted on; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0
                      if isinstance(doc_id, str) else F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0,
                      F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str | Column, rows: int) -> DataFrame:
    """Texts and labels (text, label) of at most ``rows`` labelled documents that are not held out.

    Documents are taken in the order of their ids' hashes, which depends on nothing else.
    The sample of ids is bounded by ``rows``, so it is sent to all tasks and no text is shuffled.
    """
    chosen = (labels.select("doc_id", (F.col(label) if isinstance(label, str) else label).alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
