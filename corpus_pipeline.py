"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before
it kept.  Its result is written as Parquet, so a lost executor repeats one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesift.llm import byte_bpe, exact_dedup, line_rules, mixing, shingle_join
from tradesift.llm.tokens import limit_batches
from tradesift.session import materialize


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove navigation, clutter and boilerplate lines, and documents that fail the quality rules."""
    limit_batches(spark)
    cleaned = line_rules.clean_documents(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    limit_batches(spark)
    return shingle_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources so that sources are weighted more evenly."""
    return mixing.repeat_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    limit_batches(spark)
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "lang", "text"), byte_bpe.read_ranks())
    return encoded.select("doc_id", "source", "lang", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("clean lines", clean_lines),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
