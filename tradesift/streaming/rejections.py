"""Alert history from the audit log read as a stream: rejections per whole hour.

Tumbling one-hour windows aligned to whole hours.  There is no watermark: a
late audit row still counts in its hour, so the aggregate keeps one state row
per hour seen (a few thousand per year) and every micro-batch publishes the
complete table as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradesift.schema import AUDIT_COLUMNS
from tradesift.sources.store import TableStore
from tradesift.streaming import stream_id

HOURLY_TABLE = "hourly_rejections"


def hourly_counts(audit_stream: DataFrame) -> DataFrame:
    return audit_stream.groupBy(F.window("rejected_at", "1 hour")).agg(F.count(F.lit(1)).alias("rejections"))


def publish_counts(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    tag = f"hourly-{stream_id(batch)}-{batch_id}"
    if store.has_tag(tag):
        return
    rows = batch.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        F.col("rejections").cast("long").alias("rejections"),
    )
    store.commit(store.write_batch(HOURLY_TABLE, rows, kind="snapshot"), tag=tag)


def stream_rejection_counts(spark: SparkSession, source: str, schema: T.StructType, store: TableStore, checkpoint: str) -> None:
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 4).parquet(source).select(*AUDIT_COLUMNS)
    query = (
        hourly_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: publish_counts(store, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
