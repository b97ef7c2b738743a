"""From raw documents to packed training sequences: each stage works on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import exact_copies, mixing, near_duplicates, packing, toxicity
from trafficlens.session import new_run_dir
from trafficlens.sources.tables import table_path


def _tokenizer() -> str:
    """The tokenizer file by which documents are mixed and packed."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold of their language."""
    source = spark.read.parquet(table_path(data_dir, "documents"))
    model = toxicity.fit_toxicity(source, spark.read.parquet(table_path(data_dir, "labels")), usable=F.lit(True))
    scored = toxicity.score_toxicity(docs, model, score_col="_score")
    return scored.where(~toxicity.is_toxic(model, F.col("_score"), F.col("lang"))).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A mixture with nine tenths of the tokens in which small sources, languages and topics weigh more."""
    margins = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic_of(F.col("text"))}
    counted = packing.add_token_counts(docs, _tokenizer(), count_col="_tokens")
    return mixing.mix_documents(counted, margins, F.col("_tokens"), share=0.9).where("sampled").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs, _tokenizer(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written as Parquet and read by the next stage."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
