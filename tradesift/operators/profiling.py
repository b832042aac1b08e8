"""Profiles of the message history, the audit log, the manifest and the inbox.

All of these are aggregates with map-side combining, or joins of aggregates,
so no single trade, file or key is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesift.operators.marts import date_literal
from tradesift.schema import (
    DEFAULT_CURRENCIES,
    INVALID_CURRENCY,
    INVALID_DATES,
    INVALID_NOTIONAL,
    LOADED,
    LOWER_VERSION,
    MESSAGE_COLUMNS,
    PAST_MATURITY,
    PAYLOAD_KEYS,
    QUARANTINED,
    REJECTION_PREFIX,
    SUPERSEDED,
    VALID_CURRENT,
)
from tradesift.sources.inbox import NAME_DAY_PATTERN, picked_files

# Relative accuracy of approximate percentiles: 1 / 10,000 of the group size.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of approximate distinct counts.
DISTINCT_RSD = 0.01


def _count(cond: Column, weight: str = "n") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("long")


def _rejected() -> Column:
    return F.col("disposition").startswith(REJECTION_PREFIX)


def disposition_counts(weighted: DataFrame) -> DataFrame:
    return weighted.groupBy("disposition").agg(F.sum("n").cast("long").alias("messages"))


def file_disposition_summary(weighted: DataFrame) -> DataFrame:
    d = F.col("disposition")
    return weighted.groupBy("source_file_name").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.sum("n").cast("long").alias("messages"),
        _count(d == VALID_CURRENT).alias("valid_current"),
        _count(d == SUPERSEDED).alias("superseded"),
        _count(_rejected()).alias("rejected"),
        _count(d == LOWER_VERSION).alias("lower_version"),
        _count(d == INVALID_NOTIONAL).alias("invalid_notional"),
        _count(d == INVALID_CURRENCY).alias("invalid_currency"),
        _count(d == INVALID_DATES).alias("invalid_dates"),
        _count(d == PAST_MATURITY).alias("past_maturity"),
    )


def source_system_rejection_rates(weighted: DataFrame) -> DataFrame:
    per = weighted.groupBy("source_system").agg(
        F.sum("n").cast("long").alias("messages"),
        _count(_rejected()).alias("rejected"),
        _count(F.col("disposition") == SUPERSEDED).alias("superseded"),
    )
    return per.withColumn("rejected_share", F.col("rejected").cast("double") / F.col("messages").cast("double"))


def trade_version_summary(weighted: DataFrame) -> DataFrame:
    return weighted.groupBy("trade_id").agg(
        F.sum("n").cast("long").alias("messages"),
        F.count_distinct("version").cast("long").alias("versions"),
        F.max("version").alias("max_version"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        _count(F.col("disposition") == VALID_CURRENT).alias("valid_rows"),
        _count(_rejected()).alias("rejected_rows"),
    )


def out_of_order_versions(messages: DataFrame) -> DataFrame:
    """Messages below the highest version of their trade that arrived strictly earlier.

    Versions are first reduced to one maximum per (trade, arrival time); the
    running maximum over earlier arrival times is a window over those few
    rows per trade, then joined back to the messages.
    """
    keyed = messages.where(
        F.col("trade_id").isNotNull() & F.col("version").isNotNull() & F.col("loaded_at").isNotNull()
    )
    per_arrival = keyed.groupBy("trade_id", "loaded_at").agg(F.max("version").alias("_v"))
    w = Window.partitionBy("trade_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_arrival.select("trade_id", "loaded_at", F.max("_v").over(w).alias("earlier_max_version"))
    return (
        keyed.select("trade_id", "version", "source_file_name", "loaded_at")
        .join(earlier, ["trade_id", "loaded_at"])
        .where(F.col("version") < F.col("earlier_max_version"))
        .select("trade_id", "version", "source_file_name", "loaded_at", "earlier_max_version")
    )


def exact_duplicate_messages(messages: DataFrame) -> DataFrame:
    return (
        messages.groupBy(*MESSAGE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def near_miss_currencies(messages: DataFrame, currencies: list[str] | None = None) -> DataFrame:
    allowed = list(currencies or DEFAULT_CURRENCIES)
    normalized = F.upper(F.regexp_replace("currency", r"^\s+|\s+$", ""))
    return (
        messages.where(F.col("currency").isNotNull() & ~F.col("currency").isin(allowed))
        .withColumn("normalized", normalized)
        .where(F.col("normalized").isin(allowed))
        .groupBy("currency", "normalized")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def arrival_lag_quantiles(messages: DataFrame) -> DataFrame:
    # The interval between two wall-clock times, whatever the session's time zone skips or repeats.
    lag = (F.col("loaded_at") - F.col("event_timestamp")).cast("interval second").cast("decimal(18,6)")
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        messages.where(F.col("loaded_at").isNotNull() & F.col("event_timestamp").isNotNull())
        .select("source_system", lag.cast("double").alias("lag"))
        .groupBy("source_system")
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
        .select(
            "source_system",
            "messages",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_trades_per_day(messages: DataFrame) -> DataFrame:
    return messages.groupBy(F.to_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("trade_id", DISTINCT_RSD).cast("long").alias("trades"),
    )


def notional_quantiles_by_currency(messages: DataFrame) -> DataFrame:
    # Quantiles are found on doubles, which lose cents of very large amounts; the amounts themselves are then looked up.
    amounts = messages.where(F.col("notional") > 0).select("currency", "notional", F.col("notional").cast("double").alias("rounded"))
    q = F.percentile_approx("rounded", [0.5, 0.99], PERCENTILE_ACCURACY)
    quantiles = amounts.groupBy(F.col("currency").alias("group")).agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    # One row per currency. Without the hint, all amounts of a currency would be sorted in one task.
    own = amounts.join(F.broadcast(quantiles), F.col("currency").eqNullSafe(F.col("group")) & F.array_contains("q", F.col("rounded")))
    p50, p99 = (F.max(F.when(F.col("rounded") == F.col("q")[k], F.col("notional"))).cast("decimal(38,2)") for k in (0, 1))
    return own.groupBy("currency", "messages").agg(p50.alias("p50"), p99.alias("p99"))


def audit_key_repeats(audit: DataFrame) -> DataFrame:
    return (
        audit.groupBy("trade_id", "version", "source_file_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("rejection_reason").cast("long").alias("reasons"),
            F.min("rejected_at").alias("first_rejected_at"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
        .where(F.col("rows") > 1)
    )


def manifest_row_reconciliation(manifest: DataFrame, messages: DataFrame) -> DataFrame:
    """Files whose latest LOADED manifest count differs from the rows present, and unmanifested files."""
    latest = manifest.groupBy("file_name").agg(
        F.max(
            F.struct(
                F.col("recorded_at"),
                (F.col("status") == LOADED).alias("is_loaded"),
                F.col("rows_loaded"),
            )
        ).alias("latest"),
        F.max(F.col("status") == LOADED).alias("ever_loaded"),
    )
    present = messages.groupBy(F.col("source_file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("table_rows"))
    j = latest.join(present, "file_name", "full_outer")
    table_rows = F.coalesce(F.col("table_rows"), F.lit(0)).cast("long")
    differs = F.col("latest.is_loaded") & ~F.col("latest.rows_loaded").eqNullSafe(table_rows)
    unmanifested = F.col("table_rows").isNotNull() & ~F.coalesce(F.col("ever_loaded"), F.lit(False))
    return j.where(differs | unmanifested).select(
        "file_name",
        F.when(F.col("latest.is_loaded"), F.col("latest.rows_loaded")).cast("long").alias("manifest_rows"),
        table_rows.alias("table_rows"),
    )


def missing_file_days(manifest: DataFrame, start, end) -> DataFrame:
    """Days of [start, end] with no LOADED file, and how many files of the day were quarantined."""
    stamp = F.regexp_extract("file_name", NAME_DAY_PATTERN, 1)
    day = F.try_to_date(F.when(stamp != "", stamp), "yyyyMMdd")
    named = manifest.select("file_name", "status", day.alias("day")).where(F.col("day").isNotNull())
    per_day = named.groupBy("day").agg(
        F.max(F.col("status") == LOADED).alias("loaded"),
        F.count_distinct(F.when(F.col("status") == QUARANTINED, F.col("file_name"))).alias("quarantined_files"),
    )
    span = manifest.sparkSession.range(1).select(
        F.explode(F.sequence(date_literal(start), date_literal(end))).alias("missing_day")
    )
    j = span.join(per_day, span["missing_day"] == per_day["day"], "left")
    return j.where(~F.coalesce(F.col("loaded"), F.lit(False))).select(
        "missing_day", F.coalesce(F.col("quarantined_files"), F.lit(0)).cast("long").alias("quarantined_files")
    )


def payload_key_drift(raw: DataFrame, known: list[str] | None = None) -> DataFrame:
    """Top-level payload keys outside the staged twelve: payloads and files holding each."""
    known = list(known or PAYLOAD_KEYS)
    keys = F.map_keys(F.try_variant_get("raw_payload", "$", "map<string,variant>"))
    return (
        raw.select("source_file_name", F.explode(keys).alias("key_name"))
        .where(~F.col("key_name").isin(known))
        .groupBy("key_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("source_file_name").cast("long").alias("files"),
            F.min("source_file_name").alias("first_file"),
        )
    )


def redelivered_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Picked-up files whose content equals that of a file with a smaller name.

    Files are grouped by a content signature (line count and two independent
    sums of per-line hashes); each file is then verified line by line against
    the smallest-named file of its group, so a hash collision cannot report a
    false match and no pairs within a group are formed.
    """
    picked = picked_files(listing).select("file_name")
    text = F.regexp_replace("line_text", r"\r\z", "")
    l = lines.join(picked, "file_name", "left_semi").select("file_name", "line_no", text.alias("t"))
    h1 = F.xxhash64(F.col("line_no"), F.col("t"))
    h2 = F.xxhash64(F.col("t"), F.col("line_no"), F.lit("content"))
    sig = l.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("s1"),
        F.sum(h2.cast("decimal(38,0)")).alias("s2"),
    )
    originals = sig.groupBy("lines", "s1", "s2").agg(F.min("file_name").alias("original"))
    cand = sig.join(originals, ["lines", "s1", "s2"]).where(F.col("file_name") != F.col("original"))
    pairs = cand.select("file_name", "original", "lines")
    mine = l.join(pairs.select("file_name", "original"), "file_name")
    theirs = l.select(F.col("file_name").alias("original"), "line_no", F.col("t").alias("t_orig"))
    matched = (
        mine.join(theirs, ["original", "line_no"])
        .where(F.col("t") == F.col("t_orig"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    return pairs.join(matched, "file_name").where(F.col("matched") == F.col("lines")).select(
        "file_name", "original", F.col("lines").cast("long")
    )

