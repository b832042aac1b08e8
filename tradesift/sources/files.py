"""Reading inbox files from a folder into line records.

A line is the text between newline characters; a final newline ends the last line rather
than starting an empty one, and a CR before the newline is kept.  A byte-order mark at the
start of a file is dropped.

Plain files are read in blocks, several tasks to a large file.  A block doesn't know how many
lines come before it, so the lines are written once with their place in the block, and the
blocks' line counts then give the numbers.  A gzipped file has no such blocks and is read by one task.

A line that is not valid UTF-8 comes as ``UNREADABLE``, which is no JSON value, and so does a
last line for a gzipped file that doesn't decompress to its end.  Either way the file's
other lines are there, and the rules for broken lines apply.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradesift.session import materialize

UNREADABLE = "\ufffd"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
#: Bytes decompressed at once.
CHUNK = 1 << 20
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of the files at ``paths``: file_name, line_no (from 1), line_text."""
    packed = [p for p in paths if p.endswith(".gz")]
    plain = [p for p in paths if not p.endswith(".gz")]
    lines = spark.createDataFrame([], LINE_SCHEMA)
    if plain:
        lines = lines.unionByName(_plain_lines(spark, plain))
    if packed:
        lines = lines.unionByName(_gzipped_lines(spark, packed))
    return lines


def _readable(line: str) -> Column:
    return F.when(F.is_valid_utf8(line), F.col(line)).otherwise(F.lit(UNREADABLE))


def _file_name() -> Column:
    """The name of the file a row comes from; Spark gives it with some characters as in a URL."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name")


def _plain_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        _file_name(),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        _readable("value").alias("line_text"),
    )
    lines = materialize(lines, "inbox-lines")
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file_name", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(before, ["file_name", "block"]).select("file_name", number.alias("line_no"), "line_text")


def _gzipped_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    files = spark.read.format("binaryFile").load(paths).select(_file_name(), "content")
    lines = files.mapInArrow(_unpacked, "file_name string, line_no bigint, line binary")
    return lines.withColumn("line", F.col("line").cast("string")).select("file_name", "line_no", _readable("line").alias("line_text"))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(*batch.columns):
            line_no = 1
            for lines in gzip_lines(content.as_buffer()):
                numbers = range(line_no, line_no + len(lines))
                line_no += len(lines)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(lines), pa.string()), pa.array(numbers, pa.int64()), pa.array(lines, pa.binary())],
                    names=["file_name", "line_no", "line"],
                )


def gzip_lines(content: pa.Buffer | bytes) -> Iterator[list[bytes]]:
    """The lines of gzip data, some at a time; ``UNREADABLE`` ends data that breaks off or is damaged."""
    parts, started = [], False
    for data in _decompressed(memoryview(content)):
        if data is None:
            yield [UNREADABLE.encode()]
            return
        parts.append(data)
        if b"\n" not in data:
            continue
        *lines, rest = b"".join(parts).split(b"\n")
        if not started:
            lines[0] = lines[0].removeprefix(BYTE_ORDER_MARK)
        parts, started = [rest], True
        yield lines
    last = b"".join(parts)
    last = last if started else last.removeprefix(BYTE_ORDER_MARK)
    if last:
        yield [last]


def _decompressed(content: memoryview) -> Iterator[bytes | None]:
    """Chunks of the data that the gzip members hold, then None if they don't end properly."""
    at = 0
    while at < len(content):
        member = zlib.decompressobj(wbits=31)
        waiting = b""
        while not member.eof:
            if not waiting:
                waiting = content[at : at + CHUNK]
                at += len(waiting)
            if not len(waiting):
                yield None
                return
            try:
                data = member.decompress(waiting, CHUNK)
            except zlib.error:
                yield None
                return
            waiting = member.unconsumed_tail
            if data:
                yield data
        at -= len(member.unused_data)


def list_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of the files in ``folder``: file_name, file_path, size_bytes, modified_at (UTC).

    Taken from the Hadoop file system rather than a scan, because file scans
    skip zero-byte files, which a load must still record.  The listing holds
    one small row per file.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    rows = []
    for status in fs.listStatus(path):
        if status.isFile():
            p = status.getPath()
            rows.append((p.getName(), p.toString(), int(status.getLen()), int(status.getModificationTime())))
    listing = spark.createDataFrame(rows, "file_name string, file_path string, size_bytes bigint, modified_ms bigint")
    return listing.select(
        "file_name",
        "file_path",
        "size_bytes",
        F.timestamp_add("MILLISECOND", F.col("modified_ms"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias(
            "modified_at"
        ),
    )
