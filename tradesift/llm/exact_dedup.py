"""Exact duplicates without shuffling the texts that have none.

Two texts are equal if they are identical once white space is deleted.  A first
pass puts every text's hash in a Bloom filter that remembers which hashes may occur
twice.  In the second pass only texts with such a hash are shuffled and grouped by
their SHA-256; all others pass straight through.

NULL counts as the empty text, and empty texts are equal to each other.  The longest
text of a group stays (most code points before white space is deleted), then the
smallest id (a NULL id comes last), then any one of rows that are alike in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.llm.bloom import build_filter, filter_bits, possibly_in
from tradesift.session import materialize


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "").cast("binary"), 256)


def _may_repeat(hashed: DataFrame) -> Column:
    bits = filter_bits(hashed.count())
    return possibly_in(build_filter(hashed.select("text_key"), bits, repeated=True), F.col("text_key"), hashed)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row: the id that stays for its text, the group's size, whether this row stays, the digest."""
    hashed = materialize(
        docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), text_digest(F.col("text")).alias("text_sha256"))
        .withColumn("text_key", F.xxhash64("text_sha256"))
        .withColumn("row_no", F.monotonically_increasing_id()),
        "text-digests",
    )
    flagged = hashed.withColumn("may_repeat", _may_repeat(hashed))
    alone = flagged.where(~F.col("may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    shared = flagged.where("may_repeat")
    best = shared.groupBy("text_sha256").agg(F.min(_order("row_no")).alias("best"), F.count(F.lit(1)).alias("group_size"))
    grouped = shared.join(best, "text_sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row_no") == F.col("best.row_no")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(grouped)


def _order(*more: str) -> Column:
    return F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", *more)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    hashed = docs.select(
        row.alias("row"), "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), text_digest(F.col("text")).alias("digest")
    ).withColumn("text_key", F.xxhash64("digest"))
    keys = materialize(hashed.select("text_key"), "text-keys")
    flagged = hashed.withColumn("may_repeat", _may_repeat(keys))
    best = flagged.where("may_repeat").groupBy("digest").agg(F.min_by("row", _order()).alias("row"))
    return flagged.where(~F.col("may_repeat")).select("row.*").unionByName(best.select("row.*"))
