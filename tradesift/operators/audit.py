"""What the audit log says next to what the rules say now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.schema import AUDIT_KEY, DEFAULT_CURRENCIES, INVALID_CURRENCY, LOWER_VERSION, REJECTION_PREFIX

NOT_LOGGED = "NOT_LOGGED"
NO_LONGER_REJECTED = "NO_LONGER_REJECTED"
REASON_CHANGED = "REASON_CHANGED"


def audit_log_reconciliation(log: DataFrame, weighted: DataFrame) -> DataFrame:
    """Keys whose logged reasons differ from those of a fresh classification.

    ``weighted`` are dispositions from ``classify.weighted_dispositions``.  Both sides meet in one
    aggregate, which takes NULL key parts as equal; a key has at most a handful of reasons.
    """
    logged = log.select(*AUDIT_KEY, F.col("rejection_reason").alias("logged"), F.lit(None).cast("string").alias("current"))
    current = weighted.where(F.col("disposition").startswith(REJECTION_PREFIX))
    current = current.select(*AUDIT_KEY, F.lit(None).cast("string").alias("logged"), F.col("disposition").alias("current"))
    keys = logged.unionByName(current).groupBy(*AUDIT_KEY).agg(
        F.array_sort(F.collect_set("logged")).alias("logged_reasons"), F.array_sort(F.collect_set("current")).alias("current_reasons")
    )
    finding = (
        F.when(F.size("logged_reasons") == 0, NOT_LOGGED).when(F.size("current_reasons") == 0, NO_LONGER_REJECTED).otherwise(REASON_CHANGED)
    )
    differing = keys.where(F.col("logged_reasons") != F.col("current_reasons"))
    return differing.select(*AUDIT_KEY, finding.alias("finding"), "logged_reasons", "current_reasons")


def currency_rejections_by_source(log: DataFrame) -> DataFrame:
    """Logged currency rejections per booking system and day: slips of case or spaces, and codes that are not supported."""
    rows = log.where((F.col("rejection_reason") == INVALID_CURRENCY) & ~F.col("currency").isin(DEFAULT_CURRENCIES))
    near = F.upper(F.regexp_replace("currency", r"^\s+|\s+$", "")).isin(DEFAULT_CURRENCIES)
    return rows.groupBy("source_system", F.to_date("rejected_at").alias("day")).agg(
        F.count_if(near).alias("near_miss"), F.count_if(~near).alias("unsupported"), F.array_sort(F.collect_set("currency")).alias("currencies")
    )


def redelivery_impact(redelivered: DataFrame, weighted: DataFrame) -> DataFrame:
    """Per redelivered file: its messages, how many are rejected, and how many only because a copy came later.

    Only a lower version's rejection can be due to the copy: the other rules would have struck the
    original as well.
    """
    n, disposition = F.col("n"), F.col("disposition")
    counts = weighted.groupBy(F.col("source_file_name").alias("file_name")).agg(
        F.sum(n).alias("messages"),
        F.sum(F.when(disposition.startswith(REJECTION_PREFIX), n)).alias("rejected"),
        F.sum(F.when(disposition == LOWER_VERSION, n)).alias("caused_by_redelivery"),
    )
    return redelivered.select("file_name", "original").join(counts, "file_name", "left").na.fill(0)
