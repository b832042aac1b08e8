"""Ingestion runs: load pending inbox files once, quarantine broken files whole.

The raw rows of every loadable file and the manifest rows of every handled
file are written as two batches and made visible by one commit, so a run that
stops before its commit leaves nothing visible and the restart loads each
file exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradesift.operators.marts import ts_literal
from tradesift.sources import inbox
from tradesift.sources.files import list_inbox, read_lines
from tradesift.sources.store import TableStore, is_empty
from tradesift.schema import INBOX_SUFFIX, LOADED, QUARANTINED

#: Message files in a folder; gzipped ones are read as they are.
FOLDER_SUFFIXES = (INBOX_SUFFIX, INBOX_SUFFIX + ".gz")

RAW_TABLE = "raw_messages"
MANIFEST_TABLE = "load_manifest"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("raw_payload", T.VariantType()),
        T.StructField("source_file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
    ]
)
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_parsed", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)
STORE_SCHEMAS = {RAW_TABLE: RAW_SCHEMA, MANIFEST_TABLE: MANIFEST_SCHEMA}


class QuarantineError(RuntimeError):
    """Raised after a load in which at least one file was quarantined."""

    def __init__(self, files: list[str]):
        super().__init__("quarantined files: " + ", ".join(files))
        self.files = files


@dataclass
class LoadResult:
    report: DataFrame
    raw: DataFrame | None
    quarantined: list[str] = field(default_factory=list)

    def raise_for_quarantine(self) -> "LoadResult":
        if self.quarantined:
            raise QuarantineError(self.quarantined)
        return self


def load_inbox(store: TableStore, listing: DataFrame, lines: DataFrame, now, suffixes: tuple[str, ...] = (INBOX_SUFFIX,)) -> LoadResult:
    """Load every pending file once; record one manifest row per handled file, files without lines included.

    Returns the manifest rows of this run.  Call ``raise_for_quarantine`` to
    fail loudly after the other files have loaded.
    """
    manifest = store.read(MANIFEST_TABLE)
    pending = inbox.pending_inbox_files(listing, manifest, suffixes)
    if is_empty(pending):
        return LoadResult(store.spark.createDataFrame([], MANIFEST_SCHEMA), None, [])
    report = inbox.load_report(inbox.file_verdicts(pending, lines)).withColumn("recorded_at", ts_literal(now))
    # The manifest batch materialises the per-file verdicts once; the raw rows
    # are then taken from the files it records as LOADED.
    man = store.write_batch(MANIFEST_TABLE, report.select(*MANIFEST_SCHEMA.fieldNames()))
    written = store.read_batch(man)
    good = written.where(F.col("status") == LOADED).select("file_name")
    raw = store.write_batch(RAW_TABLE, inbox.raw_rows(good, lines, now))
    store.commit(raw, man)
    quarantined = sorted(
        r.file_name for r in written.where(F.col("status") == QUARANTINED).select("file_name").collect()
    )
    return LoadResult(written, store.read_batch(raw), quarantined)


def load_folder(store: TableStore, folder: str, now, suffixes: tuple[str, ...] = FOLDER_SUFFIXES) -> LoadResult:
    """Load the message files of a folder, plain and gzipped, that no earlier run handled.

    Only those files are read.  Their paths pass through the driver, as the folder's listing does.
    """
    listing = list_inbox(store.spark, folder)
    pending = inbox.pending_inbox_files(listing, store.read(MANIFEST_TABLE), suffixes).select("file_name")
    paths = [r.file_path for r in listing.join(pending, "file_name", "left_semi").select("file_path").collect()]
    return load_inbox(store, listing, read_lines(store.spark, paths), now, suffixes)


def load_named_file(store: TableStore, listing: DataFrame, lines: DataFrame, file_name: str, now) -> LoadResult:
    """Load one named file, whatever its suffix, bypassing the pattern and the manifest.

    A name that is not in the listing fails before anything is written.
    """
    if is_empty(listing.where(F.col("file_name") == file_name)):
        raise FileNotFoundError(f"no file {file_name} in the inbox")
    verdict, rows = inbox.named_file_rows(lines, file_name, now)
    v = verdict.collect()[0]
    status = QUARANTINED if v.bad_lines > 0 else LOADED
    report = store.spark.createDataFrame(
        [(file_name, status, int(v.rows_parsed), int(v.rows_parsed) if status == LOADED else 0)],
        "file_name string, status string, rows_parsed bigint, rows_loaded bigint",
    ).withColumn("recorded_at", ts_literal(now))
    man = store.write_batch(MANIFEST_TABLE, report)
    if status == QUARANTINED:
        store.commit(man)
        return LoadResult(store.read_batch(man), None, [file_name])
    raw = store.write_batch(RAW_TABLE, rows)
    store.commit(raw, man)
    return LoadResult(store.read_batch(man), store.read_batch(raw), [])


def failed_load(spark, files: list[str]) -> DataFrame:
    """Raw-table shaped result that fails when read, by any action, naming the quarantined files."""
    message = F.lit("quarantined files: " + ", ".join(files))
    nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in RAW_SCHEMA]
    return spark.range(1).where(F.when(F.col("id") == 0, F.raise_error(message).cast("boolean"))).select(*nothing)
