"""Jobs over a folder of corpus tables: one function for each operator, taking ``(spark, tables_dir)``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesift.llm import (
    byte_bpe,
    disclosure,
    exact_dedup,
    line_rules,
    link_trust,
    mixing,
    packed_ids,
    pitman_yor,
    repeated_passages,
    shingle_join,
    term_scan,
    toxic_segments,
    word_bpe,
)
from tradesift.llm.tokens import limit_batches, spread
from tradesift.session import fresh_folder, materialize

#: Hosts and paths that are decided without looking at links.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
TOXIC_FROM = 0.3
#: Closes each document in files of token ids.
END_ID = 2


def _remainder(doc_id: str, parts: int) -> Column:
    """Splits rows by id, the same way in every run."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text of 100 bytes or more, and a digest of the rest."""
    left = repeated_passages.remove_repeated_passages(documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repetitions for each document, and whether line-first cleaning keeps it."""
    return line_rules.measure_lines(documents(spark, tables_dir))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents each pass over the corpus reads, and in which order, at flattened source weights."""
    return mixing.mix_sources(documents(spark, tables_dir).select("doc_id", "source", "text")).drop("text")


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90 per cent or more."""
    return shingle_join.near_duplicates(documents(spark, tables_dir), size=3, percent=90)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its token ids and of the text they decode to."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode(spread(documents(spark, tables_dir).select("doc_id", "text")), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which one of the documents with its text stays."""
    return exact_dedup.duplicate_groups(documents(spark, tables_dir))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document by a language model of the corpus; a seventh of the ids is held out."""
    docs = documents(spark, tables_dir)
    lm = pitman_yor.train(docs.where(_remainder("doc_id", 7) != 2))
    return pitman_yor.score(docs, lm).select(
        "doc_id",
        (_remainder("doc_id", 7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(lm.totals.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by explicit rules or by the hosts that its host is linked with."""
    return link_trust.judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), URL_RULES)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the ids is held out from training."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxic_segments.fit(docs, labels.where(_remainder("doc_id", 4) != 2))
    return toxic_segments.score_toxicity(docs, model).select(
        "doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, by kind and place, with the words that give it away."""
    found = disclosure.find_personal_data(documents(spark, tables_dir))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    counts = [_count(kind).alias(f"n_{kind}") for kind in disclosure.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_places(base), 256).alias("base_sha256"), _places(F.col("spans")).alias("spans"))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to bit-packed files and describe each document as the files have it."""
    path = word_bpe.tokenizer_path()
    bits = packed_ids.width_of(word_bpe.vocabulary_size(path))
    encoder = partial(word_bpe.PieceEncoder, path, END_ID)
    files = packed_ids.write_packed(documents(spark, tables_dir), fresh_folder(spark, "token-ids"), encoder, bits)
    files = materialize(files, "token-id-files")
    n_tokens = (F.octet_length("token_ids") / 4).cast("long")
    return packed_ids.read_packed(files).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, to judge how much of it the corpus gives away."""
    return term_scan.rank_documents(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _places(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
