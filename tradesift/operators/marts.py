"""Current-state table, rejected messages, audit append, expiry sweep and merges."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.operators.classify import (
    classify_weighted,
    expand_groups,
    weighted_dispositions,
)
from tradesift.operators.joins import join_null_safe
from tradesift.schema import (
    ACTIVE,
    AUDIT_KEY,
    EXPIRED,
    MESSAGE_COLUMNS,
    REJECTION_PREFIX,
    VALID_COLUMNS,
    VALID_CURRENT,
)


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp_ntz literal (wall-clock time, no zone)."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def _fact_columns() -> list[Column]:
    return [F.col("status").alias("booking_status") if c == "status" else F.col(c) for c in MESSAGE_COLUMNS]


def lifecycle_status(as_of: str | dt.date) -> Column:
    """EXPIRED when maturity_date < as_of, else ACTIVE (NULL maturity is ACTIVE)."""
    return F.when(F.col("maturity_date") < date_literal(as_of), F.lit(EXPIRED)).otherwise(F.lit(ACTIVE))


def valid_from_classified(classified: DataFrame, now, as_of) -> DataFrame:
    """Current-state rows from classified groups: only a first copy can be VALID_CURRENT."""
    return classified.where(F.col("first_disposition") == VALID_CURRENT).select(
        *_fact_columns(),
        lifecycle_status(as_of).alias("trade_status"),
        ts_literal(now).alias("processed_at"),
    )


def valid_trades(messages: DataFrame, now, as_of, currencies=None, currency_codes=None) -> DataFrame:
    """The newest valid message of each trade with its lifecycle status as of ``as_of``."""
    return valid_from_classified(classify_weighted(messages, currencies, currency_codes), now, as_of)


def rejected_from_classified(classified: DataFrame, now) -> DataFrame:
    """Rejected messages, repeats included, shaped as audit rows."""

    def rejections(groups: DataFrame) -> DataFrame:
        return weighted_dispositions(groups).where(F.col("disposition").startswith(REJECTION_PREFIX))

    return expand_groups(classified, rejections).select(
        *_fact_columns(),
        F.col("disposition").alias("rejection_reason"),
        ts_literal(now).alias("rejected_at"),
    )


def rejected_messages(messages: DataFrame, now, currencies=None, currency_codes=None) -> DataFrame:
    return rejected_from_classified(classify_weighted(messages, currencies, currency_codes), now)


def new_audit_rows(candidates: DataFrame, audit_log: DataFrame, null_safe: bool = False) -> DataFrame:
    """Candidates whose (trade_id, version, source_file_name) is not yet in the log.

    Plain equality by default: a NULL key part never matches, so such rows are
    always appended.  The reason is not part of the key.  Repeats within the
    candidates are all kept.
    """
    keys = audit_log.select(*AUDIT_KEY)
    if null_safe:
        return join_null_safe(candidates, keys, AUDIT_KEY, "left_anti")
    return candidates.join(keys, on=AUDIT_KEY, how="left_anti")


def expire(current: DataFrame, as_of) -> DataFrame:
    """One-way expiry sweep: EXPIRED where maturity_date < as_of and not already EXPIRED."""
    return current.withColumn("trade_status", F.when(expiry_due(as_of), F.lit(EXPIRED)).otherwise(F.col("trade_status")))


def expiry_due(as_of) -> Column:
    """Rows the sweep would change."""
    return (F.col("maturity_date") < date_literal(as_of)) & (F.col("trade_status") != EXPIRED)


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def current_state_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """REMOVED / ADDED / CHANGED keys between two current-state tables (processed_at ignored)."""
    compared = [c for c in VALID_COLUMNS if c not in ("trade_id", "version", "processed_at")]
    o = old.select("trade_id", "version", *[F.col(c).alias(f"o_{c}") for c in compared], F.lit(True).alias("_in_old"))
    n = new.select(
        F.col("trade_id").alias("n_trade_id"),
        F.col("version").alias("n_version"),
        *[F.col(c).alias(f"n_{c}") for c in compared],
        F.lit(True).alias("_in_new"),
    )
    cond = F.col("trade_id").eqNullSafe(F.col("n_trade_id")) & F.col("version").eqNullSafe(F.col("n_version"))
    j = o.join(n, cond, "full_outer")
    changed = reduce(lambda a, b: a | b, [_differs(f"o_{c}", f"n_{c}") for c in compared])
    change = (
        F.when(F.col("_in_new").isNull(), F.lit("REMOVED"))
        .when(F.col("_in_old").isNull(), F.lit("ADDED"))
        .when(changed, F.lit("CHANGED"))
    )
    return j.select(
        F.when(F.col("_in_old"), F.col("trade_id")).otherwise(F.col("n_trade_id")).alias("trade_id"),
        F.when(F.col("_in_old"), F.col("version")).otherwise(F.col("n_version")).alias("version"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def touched_trades(messages: DataFrame, since) -> DataFrame:
    """Distinct trade_ids (NULL counts as one) of messages loaded at or after ``since``."""
    return messages.where(F.col("loaded_at") >= ts_literal(since)).select("trade_id").distinct()


def merge_touched(current: DataFrame, messages: DataFrame, touched: DataFrame, now, as_of) -> DataFrame:
    """Replace the rows of touched trades by their rebuild over all history.

    A trade's classification depends only on its own messages, so only the
    touched trades' history is reclassified.
    """
    history = join_null_safe(messages, touched, ["trade_id"], "left_semi")
    rebuilt = valid_trades(history, now, as_of)
    kept = join_null_safe(current, touched, ["trade_id"], "left_anti")
    return kept.select(*VALID_COLUMNS).unionByName(rebuilt.select(*VALID_COLUMNS))


def incremental_merge(current: DataFrame, messages: DataFrame, last_build, now, as_of) -> DataFrame:
    return merge_touched(current, messages, touched_trades(messages, last_build), now, as_of)
