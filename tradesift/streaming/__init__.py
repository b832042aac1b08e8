"""Structured Streaming jobs: continuous ingestion, merge upkeep and alert history.

Each stream keeps its progress in a checkpoint folder and writes through the
committed table store from ``foreachBatch``.  A micro-batch commits with its
batch id as tag, so a batch replayed after a failure sees its own commit and
writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def stream_id(batch: DataFrame) -> str:
    """The id that Spark keeps in the checkpoint of the stream a micro-batch belongs to.

    Batch numbers start anew with a new checkpoint, so only both together tell
    whether a batch has been committed before.  Outside a stream it is empty.
    """
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
