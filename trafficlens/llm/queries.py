"""The operators applied to the tables of a data folder; every function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import exact_copies, likelihood, mixing, near_duplicates, packing, private_data, quality_rules, repeated_passages, token_counts, toxicity
from trafficlens.session import checkpoint_root
from trafficlens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixture_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep so that sources, languages and topics are mixed more evenly than they occur."""
    checkpoint_root(spark)
    docs = packing.add_token_counts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    # Kept, because it is read twice and encoding is what costs most.
    docs = docs.select("doc_id", "source", "lang", mixing.topic_of(F.col("text")).alias("topic"), "n_tokens").checkpoint()
    return mixing.mix_documents(docs, {name: F.col(name) for name in ("source", "lang", "topic")}, tokens=F.col("n_tokens"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.85 or more, and which one stays."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents with their places in 1024-token sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from three quarters of the labels; the rest is held out.

    ``predicted`` uses one threshold for all, ``flagged`` that of the document's language.
    """
    docs = _table(spark, data_dir, "documents")
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels"), usable=part != 2)
    scored = toxicity.score_toxicity(docs.select("doc_id", "lang", "text"), model)
    return scored.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"),
                         toxicity.is_toxic(model, F.col("score"), F.col("lang")).alias("flagged"))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements of every document and whether it passes the base rules and the newest policy."""
    ledger = quality_rules.build_ledger(_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_rules.fails("base").alias("base_failed"), (~quality_rules.fails("2026-03")).alias("kept"), "failures")


def private_data_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = private_data.find_private_data(_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, private_data.PATTERNS), F.sha2(private_data.written(F.col("base")), 256).alias("base_sha256"),
                        private_data.written(F.concat("base", "secrets")).alias("spans"))


def repeated_passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier document has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts: which document stays for each one, and the digest of its text."""
    return exact_copies.mark_copies(_table(spark, data_dir, "documents"),
                                    carry={"text_sha256": F.sha2(F.coalesce("text", F.lit("")), 256)})


def token_counts_of_documents(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds ``limit`` tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, _tokenizer("word_bpe_49k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def likelihood_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = likelihood.score_texts(docs, _tokenizer("piece_bpe_32k.model"), training=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
