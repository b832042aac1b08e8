"""The inbox: which files a load picks up, line verdicts, quarantine and raw rows.

Inputs are the inbox listing (``file_name, file_path, size_bytes,
modified_at``), the lines of the files (``file_name, line_no, line_text``) and
the load manifest (``file_name, status, rows_parsed, rows_loaded,
recorded_at``).  A file is all-or-nothing: one BAD line quarantines the whole
file, and its GOOD lines are not loaded either.

The listing and the manifest hold one row per file, so they are small next to
the lines; the per-file verdict is a partial aggregate over the lines, so a
very large file does not land in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesift.functions.json_lines import judged_lines
from tradesift.operators.marts import ts_literal
from tradesift.schema import BAD, BLANK, FAILED, GOOD, INBOX_SUFFIX, LOADED, QUARANTINED

# Producer time stamped in a trade file name: trades_YYYYMMDDTHHMMSS...
NAME_TIME_PATTERN = r"^trades_([0-9]{8}T[0-9]{6})"
NAME_DAY_PATTERN = r"^trades_([0-9]{8})T"
# Length of "trades_YYYYMMDD".
NAME_DAY_LENGTH = 15


def picked_files(inbox: DataFrame, suffixes: tuple[str, ...] = (INBOX_SUFFIX,)) -> DataFrame:
    """Files whose names end in exactly one of ``suffixes``."""
    return inbox.where(reduce(or_, [F.col("file_name").endswith(suffix) for suffix in suffixes]))


def select_inbox_files(inbox: DataFrame) -> DataFrame:
    """Files that a load picks up, with their 1-based load order by name.

    Names are numbered among those with the same beginning (one day's files), and the days'
    counts are added up, so no task sorts the whole listing.
    """
    picked = picked_files(inbox).withColumn("_day", F.left("file_name", F.lit(NAME_DAY_LENGTH)))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = picked.groupBy("_day").agg(F.count(F.lit(1)).alias("_files"))
    days = days.select("_day", F.coalesce(F.sum("_files").over(earlier), F.lit(0)).alias("_before"))
    order = F.col("_before") + F.row_number().over(Window.partitionBy("_day").orderBy("file_name"))
    return picked.join(days, "_day").select("file_name", "file_path", "size_bytes", "modified_at", order.cast("int").alias("load_order"))


def manifest_state(manifest: DataFrame) -> DataFrame:
    """Per file: whether an earlier run handled it (LOADED or QUARANTINED) and whether it FAILED."""
    return manifest.groupBy("file_name").agg(
        F.max(F.col("status").isin(LOADED, QUARANTINED)).alias("handled"),
        F.max(F.col("status") == FAILED).alias("failed_before"),
    )


def pending_inbox_files(inbox: DataFrame, manifest: DataFrame, suffixes: tuple[str, ...] = (INBOX_SUFFIX,)) -> DataFrame:
    """Picked-up files never loaded or quarantined; FAILED-only files are retried."""
    state = manifest_state(manifest)
    picked = picked_files(inbox, suffixes)
    j = picked.join(state, "file_name", "left")
    return j.where(~F.coalesce(F.col("handled"), F.lit(False))).select(
        "file_name",
        "size_bytes",
        "modified_at",
        F.coalesce(F.col("failed_before"), F.lit(False)).alias("retry"),
    )


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Verdict of every line: BLANK, GOOD or BAD."""
    return judged_lines(lines).select("file_name", "line_no", "verdict")


def file_verdicts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file of ``files`` (zero-line files included): line counts by verdict."""
    judged = judged_lines(lines.join(files.select("file_name"), "file_name", "left_semi"))
    per = judged.groupBy("file_name").agg(
        F.count_if(F.col("verdict") == BAD).alias("bad_lines"),
        F.min(F.when(F.col("verdict") == BAD, F.col("line_no"))).alias("first_bad_line"),
        F.count_if(F.col("verdict") == GOOD).alias("good_lines"),
        F.count_if(F.col("verdict") != BLANK).alias("rows_parsed"),
    )
    return files.select("file_name").join(per, "file_name", "left").select(
        "file_name",
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
        F.col("first_bad_line").cast("long"),
        F.coalesce("good_lines", F.lit(0)).cast("long").alias("good_lines"),
        F.coalesce("rows_parsed", F.lit(0)).cast("long").alias("rows_parsed"),
    )


def file_quarantine(inbox: DataFrame, lines: DataFrame) -> DataFrame:
    """Picked-up files with at least one BAD line."""
    v = file_verdicts(picked_files(inbox), lines)
    return v.where(F.col("bad_lines") > 0).select("file_name", "bad_lines", "first_bad_line", "good_lines")


def load_report(verdicts: DataFrame) -> DataFrame:
    """LOADED or QUARANTINED with rows parsed and loaded, from ``file_verdicts``."""
    quarantined = F.col("bad_lines") > 0
    return verdicts.select(
        "file_name",
        F.when(quarantined, F.lit(QUARANTINED)).otherwise(F.lit(LOADED)).alias("status"),
        "rows_parsed",
        F.when(quarantined, F.lit(0).cast("long")).otherwise(F.col("rows_parsed")).alias("rows_loaded"),
    )


def file_load_report(inbox: DataFrame, lines: DataFrame) -> DataFrame:
    return load_report(file_verdicts(picked_files(inbox), lines))


def raw_rows(files: DataFrame, lines: DataFrame, now) -> DataFrame:
    """GOOD lines of ``files`` as raw rows: payload, file name, arrival time, line number.

    ``files`` must already exclude quarantined files.
    """
    judged = judged_lines(lines.join(files.select("file_name"), "file_name", "left_semi"))
    return judged.where(F.col("verdict") == GOOD).select(
        F.col("payload").alias("raw_payload"),
        F.col("file_name").alias("source_file_name"),
        ts_literal(now).alias("loaded_at"),
        F.col("line_no").cast("long").alias("line_no"),
    )


def loadable_files(inbox: DataFrame, lines: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pending files with their verdict counts, the subset that loads)."""
    pending = pending_inbox_files(inbox, manifest)
    verdicts = file_verdicts(pending, lines)
    good = verdicts.where(F.col("bad_lines") == 0).select("file_name")
    return verdicts, good


def load_raw_messages(inbox: DataFrame, lines: DataFrame, manifest: DataFrame, now) -> DataFrame:
    """Raw rows of the pending, well-formed files."""
    _, good = loadable_files(inbox, lines, manifest)
    return raw_rows(good, lines, now)


def named_file_rows(lines: DataFrame, file_name: str, now) -> tuple[DataFrame, DataFrame]:
    """(verdict counts, raw rows) of one explicitly named file, whatever its suffix."""
    mine = lines.where(F.col("file_name") == file_name)
    judged = judged_lines(mine)
    verdict = judged.agg(
        F.count_if(F.col("verdict") == BAD).alias("bad_lines"),
        F.count_if(F.col("verdict") != BLANK).alias("rows_parsed"),
    )
    rows = judged.where(F.col("verdict") == GOOD).select(
        F.col("payload").alias("raw_payload"),
        F.col("file_name").alias("source_file_name"),
        ts_literal(now).alias("loaded_at"),
        F.col("line_no").cast("long").alias("line_no"),
    )
    return verdict, rows


def late_inbox_files(inbox: DataFrame, hours: int = 24) -> DataFrame:
    """Files whose modified_at is more than ``hours`` after the producer time in their name."""
    stamp = F.regexp_extract("file_name", NAME_TIME_PATTERN, 1)
    # Read as wall-clock time, whatever the session's time zone.
    named = F.regexp_replace(stamp, r"^(....)(..)(..)T(..)(..)(..)$", "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz")
    late = (F.col("modified_at") - F.col("named_at")).cast("interval hour")
    return (
        inbox.select("file_name", named.alias("named_at"), "modified_at")
        .where(F.col("named_at").isNotNull())
        .where(F.col("modified_at") > F.timestamp_add("HOUR", F.lit(hours), F.col("named_at")))
        .select("file_name", "named_at", "modified_at", late.cast("long").alias("hours_late"))
    )
