"""Continuous ingestion of inbox files delivered as line records.

The source is a folder where every arriving inbox file lands as one Parquet
file of its lines (``file_name, line_no, line_text``), so a micro-batch always
holds whole files and the whole-file quarantine rule can be applied per batch.
Files a previous run recorded as LOADED or QUARANTINED are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradesift.operators.marts import ts_literal
from tradesift.plans.ingest import MANIFEST_SCHEMA, MANIFEST_TABLE, RAW_TABLE
from tradesift.schema import INBOX_SUFFIX, LOADED, QUARANTINED
from tradesift.sources import inbox
from tradesift.sources.store import TableStore
from tradesift.streaming import stream_id

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line_text", T.StringType()),
    ]
)


def ingest_batch(store: TableStore, batch: DataFrame, batch_id: int, now: dt.datetime | None = None) -> None:
    """Load the whole files of one micro-batch; one commit for raw and manifest rows."""
    tag = f"ingest-{stream_id(batch)}-{batch_id}"
    if store.has_tag(tag):
        return
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    lines = batch.where(F.col("file_name").endswith(INBOX_SUFFIX))
    handled = store.read(MANIFEST_TABLE).where(F.col("status").isin(LOADED, QUARANTINED)).select("file_name")
    todo = lines.select("file_name").distinct().join(handled, "file_name", "left_anti")
    report = inbox.load_report(inbox.file_verdicts(todo, lines)).withColumn("recorded_at", ts_literal(now))
    man = store.write_batch(MANIFEST_TABLE, report.select(*MANIFEST_SCHEMA.fieldNames()))
    good = store.read_batch(man).where(F.col("status") == LOADED).select("file_name")
    raw = store.write_batch(RAW_TABLE, inbox.raw_rows(good, lines, now))
    store.commit(raw, man, tag=tag)


def stream_ingest(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    files_per_batch: int = 4,
) -> None:
    """Run the ingestion stream until every file now in ``source`` is processed."""
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(store, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
