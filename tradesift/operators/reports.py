"""Status, exposure and alert reports over the current-state table and the audit log.

Each report is a distributed aggregate; only its small result reaches the
caller.  Top-k reports use ``orderBy().limit()`` (planned as a take-ordered)
or a ``row_number() <= k`` filter, which Spark turns into a partial top-k per
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesift.functions.labels import (
    compact_money_label,
    count_label,
    percent_legend,
    reason_label,
    whole_money_label,
)
from tradesift.operators.marts import date_literal, ts_literal
from tradesift.schema import ACTIVE, EXPIRED

DECIMAL_2 = "decimal(38,2)"


def status_kpis(current: DataFrame, audit: DataFrame) -> DataFrame:
    """Active, expired, rejected, their total, and total valid notional, in one pass per table."""
    flags = current.select(
        (F.col("trade_status") == ACTIVE).cast("long").alias("a"),
        (F.col("trade_status") == EXPIRED).cast("long").alias("e"),
        F.lit(0).cast("long").alias("r"),
        F.col("notional").alias("amount"),
    ).unionByName(
        audit.select(
            F.lit(0).cast("long").alias("a"),
            F.lit(0).cast("long").alias("e"),
            F.lit(1).cast("long").alias("r"),
            F.lit(None).cast(DECIMAL_2).alias("amount"),
        )
    )
    totals = flags.agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("active_trades"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("expired_trades"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("rejected_messages"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(DECIMAL_2).alias("total_notional"),
    )
    return totals.select(
        "active_trades",
        "expired_trades",
        "rejected_messages",
        (F.col("active_trades") + F.col("expired_trades") + F.col("rejected_messages")).alias("total"),
        "total_notional",
    )


def _share(count_col: str) -> F.Column:
    return F.coalesce(F.try_divide(F.col(count_col) * F.lit(100.0), F.col("total").cast("double")), F.lit(0.0))


def status_shares(current: DataFrame, audit: DataFrame) -> DataFrame:
    """Always three rows: Active, Expired, Rejected with count and percent of the total."""
    k = status_kpis(current, audit)
    rows = F.array(
        F.struct(F.lit("Active").alias("status"), F.col("active_trades").alias("count")),
        F.struct(F.lit("Expired").alias("status"), F.col("expired_trades").alias("count")),
        F.struct(F.lit("Rejected").alias("status"), F.col("rejected_messages").alias("count")),
    )
    return (
        k.select("total", F.explode(rows).alias("s"))
        .select("s.status", "s.count", "total")
        .select("status", "count", _share("count").alias("pct"))
    )


def headline_labels(current: DataFrame, audit: DataFrame) -> DataFrame:
    k = status_kpis(current, audit)
    return k.select(
        count_label(F.col("active_trades")).alias("active_label"),
        count_label(F.col("expired_trades")).alias("expired_label"),
        count_label(F.col("rejected_messages")).alias("rejected_label"),
        whole_money_label(F.col("total_notional")).alias("notional_label"),
        percent_legend("Active", _share("active_trades")).alias("active_legend"),
        percent_legend("Expired", _share("expired_trades")).alias("expired_legend"),
        percent_legend("Rejected", _share("rejected_messages")).alias("rejected_legend"),
    )


def rejections_by_reason(audit: DataFrame) -> DataFrame:
    """Count per reason with a display label, smallest count first."""
    return (
        audit.groupBy(F.col("rejection_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("reason", "count", reason_label(F.col("reason")).alias("label"))
        .orderBy(F.asc("count"), F.asc("reason"))
    )


def active_notional_by_currency(current: DataFrame) -> DataFrame:
    """Active notional per exact currency text, largest first, with a compact label."""
    return (
        current.where((F.col("trade_status") == ACTIVE) & F.col("currency").isNotNull())
        .groupBy("currency")
        .agg(F.coalesce(F.sum("notional"), F.lit(0)).cast(DECIMAL_2).alias("notional"))
        .select("currency", "notional", compact_money_label(F.col("notional")).alias("label"))
        .orderBy(F.desc("notional"), F.asc("currency"))
    )


def recent_rejections(audit: DataFrame, k: int = 50) -> DataFrame:
    cols = ["trade_id", "version", "rejection_reason", "rejected_at", "source_file_name"]
    return audit.select(*cols).orderBy(
        F.desc("rejected_at"),
        F.asc_nulls_first("trade_id"),
        F.asc_nulls_first("version"),
        F.asc_nulls_first("rejection_reason"),
        F.asc_nulls_first("source_file_name"),
    ).limit(k)


def recent_valid_trades(current: DataFrame, k: int = 200) -> DataFrame:
    cols = ["trade_id", "version", "trade_status", "maturity_date", "counterparty", "notional", "currency"]
    return current.select(*cols, "processed_at").orderBy(
        F.desc("processed_at"), *[F.asc_nulls_first(c) for c in cols]
    ).limit(k).select(*cols)


def rejection_spike_alert(audit: DataFrame, now, minutes: int = 60, threshold: int = 10) -> DataFrame:
    """One row with n when more than ``threshold`` rows were logged after now - minutes."""
    since = F.timestamp_add("MINUTE", F.lit(-minutes), ts_literal(now))
    return (
        audit.where(F.col("rejected_at") > since)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > threshold)
    )


def upcoming_maturities(current: DataFrame, as_of, days: int = 30) -> DataFrame:
    start = date_literal(as_of)
    return current.where(
        (F.col("trade_status") == ACTIVE)
        & (F.col("maturity_date") >= start)
        & (F.col("maturity_date") <= F.date_add(start, days))
    ).select(
        "trade_id",
        "version",
        "maturity_date",
        "counterparty",
        "currency",
        "notional",
        F.datediff("maturity_date", start).cast("int").alias("days_left"),
    )


def counterparty_exposure(current: DataFrame, k: int = 10) -> DataFrame:
    """Top-k counterparties by active notional within each currency."""
    per = (
        current.where(
            (F.col("trade_status") == ACTIVE) & F.col("currency").isNotNull() & F.col("counterparty").isNotNull()
        )
        .groupBy("currency", "counterparty")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.coalesce(F.sum("notional"), F.lit(0)).cast(DECIMAL_2).alias("notional"),
        )
    )
    w = Window.partitionBy("currency").orderBy(F.desc("notional"), F.asc("counterparty"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("currency", F.col("rank").cast("int"), "counterparty", "trades", "notional")
    )


def daily_rejections_by_reason(audit: DataFrame) -> DataFrame:
    return audit.groupBy(F.to_date("rejected_at").alias("day"), "rejection_reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trade_id").alias("distinct_trades"),
    )


def hourly_rejection_counts(audit: DataFrame, threshold: int = 10) -> DataFrame:
    """Per whole hour and reason: rejections, the hour's total and whether the spike alert fires."""
    # Wall-clock hours; date_trunc would pass through the session's time zone.
    hour_start = F.timestamp_add("HOUR", F.hour("rejected_at"), F.to_date("rejected_at").cast("timestamp_ntz"))
    per = audit.groupBy(hour_start.alias("hour_start"), "rejection_reason").agg(F.count(F.lit(1)).alias("rejections"))
    hour_total = F.sum("rejections").over(Window.partitionBy("hour_start"))
    return per.select(
        "hour_start",
        "rejection_reason",
        "rejections",
        hour_total.cast("long").alias("hour_total"),
    ).withColumn("alert", F.col("hour_total") > threshold)
