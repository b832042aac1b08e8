"""Committed tables on plain Parquet: append batches, snapshots and one commit log.

Parquet has no transactions, so every write goes to a folder of its own and
becomes visible only when a commit record naming it is written.  One commit
record can name batches of several tables, so rows and the manifest that
accounts for them become visible together.  A writer that dies before its
commit leaves an orphan folder that readers never list; the retry writes a new
folder.  Readers take a table's latest committed snapshot (or its base input)
plus the append batches committed after it.  A bucketed table instead takes each
bucket from the last batch that rewrote it, so an update costs as much as the
buckets it touches.

Layout under the store root::

    <table>/batch=<id>/part-*.parquet    data of one batch or snapshot
    _commits/part-*.json                 one small file per commit

The commit log is read with Spark and is small: one row per committed batch.
One writer at a time is assumed, so a store object reads the commit log once
and then adds its own commits to what it read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("committed_at", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("buckets", T.ArrayType(T.IntegerType())),
    ]
)

APPEND = "append"
SNAPSHOT = "snapshot"
BUCKETS = "buckets"
#: The column that lays out tables whose buckets are replaced one by one.
BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class PendingBatch:
    """A written but not yet committed batch."""

    table: str
    kind: str
    batch: str
    buckets: tuple[int, ...] = ()


class TableStore:
    """Tables of one pipeline under ``root``.

    ``bases`` gives a table's starting content (for example the published
    tables a run begins from); ``schemas`` gives the schema of tables that may
    still be empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bases: dict[str, DataFrame] | None = None,
        schemas: dict[str, T.StructType] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})
        self.schemas = dict(schemas or {})
        self._known: list | None = None

    # -- commit log -----------------------------------------------------------

    def _log(self) -> list:
        """Commit records; read once per store object, then kept up to date by ``commit``."""
        if self._known is None:
            try:
                self._known = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits").collect()
            except AnalysisException:
                self._known = []
        return self._known

    def _entries(self, table: str) -> list:
        return sorted((r for r in self._log() if r.table_name == table), key=lambda r: r.seq)

    def batch_path(self, table: str, batch: str) -> str:
        return f"{self.root}/{table}/batch={batch}"

    # -- writing --------------------------------------------------------------

    def write_batch(
        self, table: str, df: DataFrame, kind: str = APPEND, partition_by: list[str] | None = None
    ) -> PendingBatch:
        """Write ``df`` to a new folder of ``table``; invisible until committed.

        ``partition_by`` lays the batch out in one sub-folder per value, so
        readers that filter or join on those columns skip the other folders.
        """
        batch = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:10]
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.batch_path(table, batch))
        return PendingBatch(table, kind, batch)

    def write_buckets(self, table: str, df: DataFrame, buckets: list[int]) -> PendingBatch:
        """Write the new content of ``buckets``, a folder each; buckets without rows in ``df`` become empty.

        ``df`` has the column ``bucket``.  Its tasks write the rows as they hold them, so each
        bucket's rows should be in few tasks (see ``by_bucket``).  A table is either bucketed or
        made of snapshots and appended batches, never both.
        """
        if table in self.bases or any(e.kind != BUCKETS for e in self._entries(table)):
            raise ValueError(f"table {table} is not bucketed")
        written = self.write_batch(table, df, BUCKETS, partition_by=[BUCKET_COLUMN])
        return PendingBatch(table, BUCKETS, written.batch, tuple(buckets))

    def commit(self, *pending: PendingBatch, tag: str | None = None) -> str:
        """Make the given batches visible together, with one commit record.

        ``tag`` names the unit of work (for example a stream's batch id) so a
        replayed unit can see that it already committed.
        """
        if not pending:
            return ""
        log = self._log()
        seq = (max((r.seq for r in log), default=0) or 0) + 1
        commit_id = uuid.uuid4().hex
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        rows = [(commit_id, seq, p.table, p.kind, p.batch, now, tag, list(p.buckets) or None) for p in pending]
        records = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        records.coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        self._known = log + records.collect()
        return commit_id

    def append(self, table: str, df: DataFrame, tag: str | None = None) -> PendingBatch:
        p = self.write_batch(table, df, APPEND)
        self.commit(p, tag=tag)
        return p

    def publish(self, table: str, df: DataFrame, tag: str | None = None) -> PendingBatch:
        """Replace the table's content with ``df`` as one snapshot."""
        p = self.write_batch(table, df, SNAPSHOT)
        self.commit(p, tag=tag)
        return p

    # -- reading --------------------------------------------------------------

    def read_batch(self, p: PendingBatch) -> DataFrame:
        path = self.batch_path(p.table, p.batch)
        return self.spark.read.option("basePath", f"{self.root}/{p.table}").parquet(path).drop("batch")

    def _empty(self, table: str) -> DataFrame:
        schema = self.schemas.get(table)
        if schema is None and table in self.bases:
            schema = self.bases[table].schema
        if schema is None:
            raise KeyError(f"table {table} has no rows, base or schema")
        return self.spark.createDataFrame([], schema)

    def read(self, table: str) -> DataFrame:
        """The committed content of ``table``."""
        entries = self._entries(table)
        if any(e.kind == BUCKETS for e in entries):
            return self.read_buckets(table).drop(BUCKET_COLUMN)
        snaps = [e for e in entries if e.kind == SNAPSHOT]
        if snaps:
            last = snaps[-1]
            parts = [self.batch_path(table, last.batch)]
            parts += [self.batch_path(table, e.batch) for e in entries if e.kind == APPEND and e.seq > last.seq]
            start = None
        else:
            parts = [self.batch_path(table, e.batch) for e in entries if e.kind == APPEND]
            start = self.bases.get(table)
        frames = []
        if start is not None:
            frames.append(start)
        if parts:
            # Read the batch folders against the table root, so partition
            # columns of partitioned batches are discovered consistently;
            # the batch id itself is not data.
            written = self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*parts).drop("batch")
            if frames:
                written = written.select(*frames[0].columns)
            frames.append(written)
        if not frames:
            return self._empty(table)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read_buckets(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """A bucketed table with its column ``bucket``, or only the given buckets' files of it."""
        schema = T.StructType([f for f in self.schemas[table] if f.name != BUCKET_COLUMN]).add(BUCKET_COLUMN, T.IntegerType())
        last = {b: e.batch for e in self._entries(table) for b in e.buckets or []}
        live: dict[str, list[int]] = {}
        for bucket, batch in last.items():
            if buckets is None or bucket in buckets:
                live.setdefault(batch, []).append(bucket)
        if not live:
            return self.spark.createDataFrame([], schema)
        written = self.spark.read.schema(T.StructType(schema.fields).add("batch", T.StringType())).option("basePath", f"{self.root}/{table}")
        current = reduce(or_, ((F.col("batch") == batch) & F.col(BUCKET_COLUMN).isin(own) for batch, own in live.items()))
        return written.parquet(*(self.batch_path(table, b) for b in live)).where(current).select(*schema.names)

    def compact(self, table: str) -> PendingBatch:
        """Rewrite a table's snapshot and appended batches as one snapshot, so reads list fewer folders."""
        return self.publish(table, self.read(table))

    def unprocessed(self, source: str, target: str) -> tuple[DataFrame | None, str]:
        """Rows appended to ``source`` that ``target`` was not yet derived from, and a tag for the commit that derives them.

        The tag names the last batch it covers, so a run that stops before that commit
        leaves the same batches to the next run.
        """
        prefix = f"{target} from {source} up to "
        done = max((int(e.tag.removeprefix(prefix)) for e in self._entries(target) if (e.tag or "").startswith(prefix)), default=0)
        new = [e for e in self._entries(source) if e.kind == APPEND and e.seq > done]
        if not new:
            return None, ""
        paths = [self.batch_path(source, e.batch) for e in new]
        rows = self.spark.read.option("basePath", f"{self.root}/{source}").parquet(*paths).drop("batch")
        return rows, f"{prefix}{new[-1].seq}"

    def has_tag(self, tag: str) -> bool:
        return any(r.tag == tag for r in self._log())

    def last_commit(self, table: str) -> int:
        """Number of the last commit that changed ``table``; 0 while it has its starting content."""
        return max((e.seq for e in self._entries(table)), default=0)

    def has_commits(self, table: str) -> bool:
        return bool(self._entries(table))


def by_bucket(df: DataFrame, buckets: list[int]) -> DataFrame:
    """``df`` with each bucket's rows in one task."""
    return df.repartition(max(1, len(buckets)), BUCKET_COLUMN)


def is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0

