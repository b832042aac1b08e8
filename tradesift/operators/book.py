"""The current-state table's past, as intervals of days.

A build each morning publishes every trade's valid message.  A message enters with the first
build that sees it and leaves with the first one that sees a newer message of its version
or a higher version of its trade; it never returns.  So the whole past needs one row for each
message that was ever published, however many days it stayed.

Of the messages of one key that the same build sees first only the newest can be published.
What is compared over time is therefore at most one row for each key and build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesift.operators.classify import RECENCY_ORDER, recency_key, rule_disposition
from tradesift.operators.joins import join_null_safe
from tradesift.operators.marts import date_literal
from tradesift.schema import MESSAGE_COLUMNS, VALID_CURRENT

#: Builds run at this hour and see what was loaded before it.
BUILD_HOUR = 7


def _first_build(first_day: str | dt.date) -> Column:
    """The day of the first build that sees a message."""
    return F.greatest(F.to_date(F.timestamp_add("HOUR", F.lit(24 - BUILD_HOUR), "loaded_at")), date_literal(first_day))


def _reigns(seen: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For each key, the values that exceeded all earlier ones, from the day each appeared to the day of the next."""
    earlier = Window.partitionBy(*keys).orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy("since")
    highest = F.max(value).over(earlier)
    rising = seen.withColumn("highest", highest).where(F.col("highest").isNull() | (F.col(value) > F.col("highest")))
    return rising.drop("highest").withColumn("until", F.lead("since").over(later))


def book_history(messages: DataFrame, first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """Every message that a build from ``first_day`` to ``last_day`` published, with ``valid_from`` and ``valid_to``.

    ``valid_to`` is the day of the first build without it, NULL if the last build still had it.
    """
    seen = messages.withColumn("since", _first_build(first_day)).where(F.col("since") <= date_literal(last_day))
    newest = _reigns(
        seen.groupBy("trade_id", "version", "since").agg(F.max(recency_key()).alias("message")), ["trade_id", "version"], "message"
    )
    versions = seen.where("version IS NOT NULL").groupBy("trade_id", "since").agg(F.max("version").alias("version"))
    highest = _reigns(versions, ["trade_id"], "version").select("trade_id", "version", F.lit(True).alias("led"), F.col("until").alias("led_until"))
    # Only a version that was the highest when it appeared can be published; no version is above or below NULL.
    rows = join_null_safe(newest, highest, ["trade_id", "version"], "left").where("led OR version IS NULL")
    rows = rows.withColumn("until", F.least("until", "led_until")).where("until IS NULL OR since < until")
    rows = rows.select("trade_id", "version", *(F.col(f"message.{c}") for c in RECENCY_ORDER), "since", "until")
    named = [F.col("status").alias("booking_status") if c == "status" else F.col(c) for c in MESSAGE_COLUMNS]
    return rows.where(rule_disposition() == VALID_CURRENT).select(*named, F.col("since").alias("valid_from"), F.col("until").alias("valid_to"))


def book_on(history: DataFrame, day: str | dt.date) -> DataFrame:
    """The book as the build of ``day`` published it, without lifecycle status."""
    on = date_literal(day)
    return history.where((F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") > on)))
