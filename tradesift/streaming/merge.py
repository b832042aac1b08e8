"""Streaming upkeep of the current-state table from arriving staged messages.

Whether a message is its trade's valid one depends on two rows only: the newest
message of the highest version, and the newest one without a version.  Both are
maxima, so they can be kept per trade and merged with what arrives, in any order
and in batches of any size.  This state holds one row per trade, however many
messages the trade has had, and the published table follows from it.

State and published table are laid out by buckets of trade_id.  A micro-batch reads
and rewrites the buckets of the trades in it; both tables become visible in one
commit.  No message is dropped for lateness, so the final table equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradesift.operators.classify import RECENCY_ORDER, recency_key, rule_disposition
from tradesift.operators.marts import lifecycle_status, ts_literal
from tradesift.plans.build import CURRENT_TABLE
from tradesift.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA, VALID_COLUMNS, VALID_CURRENT, VALID_SCHEMA
from tradesift.sources.store import BUCKET_COLUMN, TableStore, by_bucket
from tradesift.streaming import stream_id

STATE_TABLE = "trade_state"
#: Buckets of the state. A table keeps the number it was begun with; larger books need more.
STATE_BUCKETS = 64

_NEWEST = T.StructType(
    [f for c in RECENCY_ORDER for f in (T.StructField(f"{c}_is_null", T.BooleanType()), MESSAGE_SCHEMA[c])]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.StringType()),
        T.StructField("highest", T.StructType([MESSAGE_SCHEMA["version"], T.StructField("newest", _NEWEST)])),
        T.StructField("unversioned", _NEWEST),
        T.StructField("processed_at", T.TimestampNTZType()),
    ]
)
SCHEMAS = {CURRENT_TABLE: VALID_SCHEMA, STATE_TABLE: STATE_SCHEMA}


def trade_bucket(buckets: int = STATE_BUCKETS) -> Column:
    """Hash bucket of trade_id (NULL trade_ids share one bucket)."""
    return F.pmod(F.xxhash64("trade_id"), F.lit(buckets)).cast("int")


def trade_states(messages: DataFrame, now) -> DataFrame:
    """One row per trade: its highest version with that version's newest message, and the newest without a version."""
    return messages.groupBy("trade_id").agg(
        F.max(F.when(F.col("version").isNotNull(), F.struct("version", recency_key().alias("newest")))).alias("highest"),
        F.max(F.when(F.col("version").isNull(), recency_key())).alias("unversioned"),
        F.first(ts_literal(now)).alias("processed_at"),
    )


def merge_states(earlier: DataFrame, arrived: DataFrame, touched: list[int]) -> DataFrame:
    """The states of all trades in either; a trade in ``arrived`` takes its time of processing from there.

    Both have the column ``bucket``.  One shuffle brings each bucket together, which serves
    the merge and the writing of its result.
    """
    both = earlier.withColumn("_arrived", F.lit(False)).unionByName(arrived.withColumn("_arrived", F.lit(True)))
    return by_bucket(both, touched).groupBy(BUCKET_COLUMN, "trade_id").agg(
        F.max("highest").alias("highest"),
        F.max("unversioned").alias("unversioned"),
        F.max_by("processed_at", "_arrived").alias("processed_at"),
    )


def valid_from_states(states: DataFrame, as_of) -> DataFrame:
    """The current-state rows that follow from ``states``, with the states' other columns."""
    numbered = F.struct("highest.version", F.col("highest.newest").alias("newest"))
    unnumbered = F.struct(F.lit(None).cast("long").alias("version"), F.col("unversioned").alias("newest"))
    rows = states.withColumn("_row", F.explode(F.array(numbered, unnumbered))).where("_row.newest IS NOT NULL")
    values = {c: F.col(f"_row.newest.{c}") for c in RECENCY_ORDER}
    messages = rows.withColumns({"version": F.col("_row.version"), **values})
    valid = messages.where(rule_disposition() == VALID_CURRENT)
    return valid.withColumns({"booking_status": F.col("status"), "trade_status": lifecycle_status(as_of)})


def merge_batch(
    store: TableStore, batch: DataFrame, batch_id: int, as_of, now: dt.datetime | None = None, buckets: int = STATE_BUCKETS
) -> None:
    """Merge one micro-batch into the states and replace the current-state rows of the buckets it touches.

    Rows of other trades in those buckets keep their ``processed_at``.
    """
    tag = f"merge-{stream_id(batch)}-{batch_id}"
    if store.has_tag(tag):
        return
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # At most ``buckets`` numbers.
    touched = sorted(r[0] for r in batch.select(trade_bucket(buckets)).distinct().collect())
    if not touched:
        return
    arrived = trade_states(batch.select(*MESSAGE_COLUMNS), now).withColumn(BUCKET_COLUMN, trade_bucket(buckets))
    merged = merge_states(store.read_buckets(STATE_TABLE, touched), arrived, touched)
    states = store.write_buckets(STATE_TABLE, merged, touched)
    # The states' files hold a bucket each, so what follows from them is written without another shuffle.
    valid = valid_from_states(store.read_batch(states), as_of).select(*VALID_COLUMNS, BUCKET_COLUMN)
    store.commit(states, store.write_buckets(CURRENT_TABLE, valid, touched), tag=tag)


def stream_classify_merge(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, as_of, files_per_batch: int = 2
) -> None:
    """Run the merge stream over every message file now in ``source``."""
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(store, df, bid, as_of))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
