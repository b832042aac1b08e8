"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0 and 1,
normalised: 1 keeps the natural shares, lower values favour small sources.  The
exponent is the lowest that repeats no source more than ``max_repeats`` times and,
if ``max_entropy`` (in nats) is given, leaves the weights no more even than that.

The weights are realised without losing a document: the most favoured large source is
read once, every other one as often as its weight asks.  A source is cut in blocks by
document id.  Each pass reads its blocks in an order of its own, and the last pass
stops where the source's token budget is used up.

Tokens are words.  A NULL source is a source of its own, and rows with a NULL id share
a block.  NULL or empty texts have no tokens and follow their block; a source without
tokens is read once.  Repeated rows count and are read as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesift.session import materialize

BLOCKS = 128
#: Each round narrows the exponent to one of this many equal parts.
PARTS = 16
ROUNDS = 6


def _block() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")


def _place(pass_no: Column) -> Column:
    """Where a source's block stands in a pass."""
    return F.xxhash64(pass_no, "source", "block")


def _block_tokens(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    return materialize(docs.select("source", _block().alias("block"), words.alias("n")).groupBy("source", "block").agg(F.sum("n").alias("tokens")), "block-tokens")


def source_shares(blocks: DataFrame) -> DataFrame:
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total, most = sources.agg(F.sum("tokens"), F.max("tokens")).first()
    total = max(total or 0, 1)
    return sources.withColumns({"share": F.col("tokens") / F.lit(total), "largest": F.lit(max(most or 0, 1) / total)})


def find_exponent(shares: DataFrame, max_repeats: float, max_entropy: float | None) -> float:
    """Narrow down the lowest exponent that keeps both limits; both only get easier as it rises."""
    shares = shares.where("share > 0")
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / PARTS for k in range(PARTS)]
        measures = []
        for k, e in enumerate(tried):
            raised = F.pow("share", F.lit(e))
            measures += [
                F.max(F.pow(F.col("share") / F.col("largest"), F.lit(e - 1))).alias(f"repeats{k}"),
                (F.log(F.sum(raised)) - F.sum(raised * e * F.log("share")) / F.sum(raised)).alias(f"entropy{k}"),
            ]
        found = shares.agg(*measures).first()
        meets = [
            (found[f"repeats{k}"] or 1) <= max_repeats and (max_entropy is None or (found[f"entropy{k}"] or 0) <= max_entropy) for k in range(PARTS)
        ]
        first = meets.index(True) if True in meets else PARTS
        if first == 0:
            return low
        low, high = tried[first - 1], tried[first] if first < PARTS else high
    return high


def _passes(blocks: DataFrame, max_repeats: float, max_entropy: float | None) -> DataFrame:
    """How often each block of each source is read."""
    shares = source_shares(blocks)
    exponent = find_exponent(shares, max_repeats, max_entropy)
    weights = shares.select(
        F.col("source").alias("of"),
        F.col("tokens").alias("source_tokens"),
        F.when(F.col("share") > 0, F.pow(F.col("share") / F.col("largest"), F.lit(exponent - 1))).otherwise(1.0).alias("repeats"),
    )
    whole = F.floor(F.col("repeats") + 1e-9)
    so_far = Window.partitionBy("source").orderBy("place", "block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        blocks.join(weights, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", whole)
        .withColumn("place", _place(F.col("whole") + 1))
        .withColumn("in_last", F.sum("tokens").over(so_far) <= (F.col("repeats") - F.col("whole")) * F.col("source_tokens"))
        .select(F.col("source").alias("of"), F.col("block").alias("of_block"), "repeats", (F.col("whole") + F.col("in_last").cast("long")).alias("passes"))
    )


MIX_COLUMNS = ["mix_pass", "mix_place", "mix_repeats"]


def _mixed(docs: DataFrame, max_repeats: float, max_entropy: float | None) -> DataFrame:
    passes = materialize(_passes(_block_tokens(docs), max_repeats, max_entropy), "block-passes")
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "source", _block().alias("block"))
    return (
        own.join(passes, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(1).cast("long"), "passes")))
        .select("row", "mix_pass", _place(F.col("mix_pass")).alias("mix_place"), F.col("repeats").alias("mix_repeats"))
    )


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, max_entropy: float | None = None) -> DataFrame:
    """Every row of ``docs`` once for each pass that reads it.

    ``mix_pass`` counts passes from 1; sorting by ``mix_pass``, ``mix_place`` gives the
    order of reading.  ``mix_repeats`` is the number of passes that the source's weight
    asks for.  They replace columns of ``docs`` with these names.
    """
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in MIX_COLUMNS]
    return _mixed(docs, max_repeats, max_entropy).select(*kept, *MIX_COLUMNS)


def repeat_documents(docs: DataFrame, max_repeats: float = 2.0, max_entropy: float | None = None) -> DataFrame:
    """As ``mix_sources``, with all columns of ``docs`` as they are and no others."""
    return _mixed(docs, max_repeats, max_entropy).select("row.*")
