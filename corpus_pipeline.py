"""From raw documents to training tokens: filter, remove near copies and benchmark text, hide personal data, encode.

Each stage takes (spark, docs, sf_dir) and works on what its predecessor kept.  All but
the last return the columns of ``docs``, whatever these are called.  Null and empty texts fall
in the first stage, as does anything else that is too short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import bpe, decontamination, jobs, ngram_join, pseudonyms, quality_rules
from cardwatch.session import new_run_dir


def unnamed(docs: DataFrame) -> DataFrame:
    """``docs`` with every column but ``text`` named by its place, so that operators' columns can't clash."""
    return docs.toDF(*("text" if c.lower() == "text" else f"_c{i}" for i, c in enumerate(docs.columns)))


def as_before(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*unnamed(docs).columns).toDF(*docs.columns)


def keep_sound_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike what else there is in their language."""
    own = [f"_c{i}" for i, c in enumerate(docs.columns) if c.lower() == "lang"]
    found = unnamed(docs).withColumn("lang", F.col(own[0]) if own else F.lit(None).cast("string"))
    return as_before(quality_rules.sound_prose(found, quality_rules.learn_references(found)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near copies.

    Only rows whose own text is a copy are dropped, also where ids repeat or are missing.
    Texts without words are copies of nothing.
    """
    # Rows are numbered once and stored, since a second reading could number them otherwise.
    folder = new_run_dir(spark, "rows")
    unnamed(docs).withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder + "/numbered")
    rows = spark.read.parquet(folder + "/numbered")
    own = f"_c{[c.lower() for c in docs.columns].index('doc_id')}"
    order = F.struct(F.col(own).isNull().alias("last"), F.col(own).alias("id"), "_row")
    copies = (ngram_join.similar_documents(rows.select(order.alias("doc_id"), "text"))
              .where("doc_id <> component_id").select("doc_id._row"))
    return as_before(rows.join(copies.hint("merge"), "_row", "left_anti"), docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in passages of benchmark items."""
    found = decontamination.mark_benchmark_words(unnamed(docs), jobs.table(spark, sf_dir, "benchmark"))
    return as_before(found.where(~decontamination.is_contaminated()), docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms under the session's key."""
    return as_before(pseudonyms.pseudonymise(unnamed(docs), jobs.secret_key(spark)), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text, and their number."""
    found = bpe.encode_texts(docs, jobs.tokenizer("byte_bpe_50k.json"))
    return found.withColumn("n_tokens", F.size("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_sound_prose),
    ("near copies", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", hide_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
