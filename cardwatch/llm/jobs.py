"""The corpus operators applied to a folder of tables, each to all of its rows and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, decontamination, language_id, licenses, ngram_join, piece_counts, pseudonyms, quality_model, quality_rules, toxicity
from .samples import held_out


#: Stands in for a secret of the caller's own, which real runs pass.
DEFAULT_KEY = "change this key"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    path = tokenizer("byte_bpe_50k.json", tokenizer_dir)
    docs = bpe.round_trip(table(spark, folder, "documents").select("doc_id", "text"), path)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labels outside the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "passages")


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = piece_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model", tokenizer_dir))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a network trained outside the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_id.identify_languages(docs.select("doc_id", "text"), language_id.fit(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and whether that makes it contaminated."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.mark_benchmark_words(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", decontamination.n_hit().alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document: 0 poor, 1 sound but toxic, 2 sound; kept from grade 1 on."""
    docs, labels = (table(spark, folder, name) for name in ("documents", "labels"))
    grade = F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))
    docs = docs.select("doc_id", "text")
    found = quality_model.grade_texts(docs, quality_model.fit(docs, labels, grade.cast("int")))
    return found.select("doc_id", held_out().alias("held_out"), "expected_grade", "at_least",
                        (F.col("at_least")[0] >= 0.5).alias("kept"))


def secret_key(spark: SparkSession) -> str:
    """The key of all pseudonyms: the session's ``spark.cardwatch.pseudonymKey``, or else a public one that hides nothing from those who know it."""
    return spark.conf.get("spark.cardwatch.pseudonymKey", DEFAULT_KEY)


def pseudonymised_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with personal data replaced by pseudonyms under ``key``, by default the session's."""
    return pseudonyms.pseudonymise(table(spark, folder, "documents").select("doc_id", "text"), key or secret_key(spark))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, repetition and distance from ordinary prose of every document, and whether it is kept."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality_rules.measure_quality(docs, quality_rules.learn_references(docs)).drop("text", "lang")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, and the families they name."""
    found = licenses.find_notices(table(spark, folder, "documents").select("doc_id", "text"), licenses.fit())
    return found.select("doc_id", F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"]))).alias("families"), "notices")
