"""How trades change from version to version.

Every version of a trade is represented by its newest message, valid or not.  One trade can
have a large share of all versions, so none of this gives a trade to one task: what can be is
a partial aggregate, and neighbouring versions are compared within ordered ranges, each of
which hands its last version on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesift.operators.classify import recency_key, rule_disposition
from tradesift.schema import VALID_CURRENT
from tradesift.session import materialize

COMPARED = ["trade_date", "maturity_date", "counterparty", "instrument_type", "notional", "currency", "price", "source_system"]


def newest_per_version(messages: DataFrame, columns: list[str]) -> DataFrame:
    """``(trade_id, version, *columns)`` of the newest message of each trade and version."""
    newest = messages.groupBy("trade_id", "version").agg(F.max(recency_key()).alias("m"))
    return newest.select("trade_id", "version", *(f"m.{c}" for c in columns))


def amendment_changes(messages: DataFrame) -> DataFrame:
    """One row per field that differs from the trade's next lower version, with both values as text.

    Messages without a trade id or version are left out; NULL equals NULL only.
    """
    keyed = messages.where("trade_id IS NOT NULL AND version IS NOT NULL")
    versions = newest_per_version(keyed, [*COMPARED, "loaded_at"])
    row = F.struct("version", *COMPARED)
    ranged = versions.repartitionByRange("trade_id", "version").withColumn("range", F.spark_partition_id())
    ranged = materialize(ranged, "version-ranges")  # keeps each row in its range
    lasts = ranged.groupBy("trade_id", "range").agg(F.max_by(row, "version").alias("last"))
    ranges = Window.partitionBy("trade_id").orderBy("range")
    handed = lasts.select("trade_id", "range", F.lag("last").over(ranges).alias("handed")).where("handed IS NOT NULL")
    own = Window.partitionBy("range", "trade_id").orderBy("version")
    before = F.coalesce(F.lag(row).over(own), F.col("handed"))
    pairs = ranged.join(handed, ["trade_id", "range"], "left").withColumn("before", before).where("before IS NOT NULL")
    fields = F.array(*(F.struct(F.lit(c).alias("field"), _text(f"before.{c}").alias("old_value"), _text(c).alias("new_value")) for c in COMPARED))
    changes = F.explode(F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))).alias("c")
    return pairs.select("trade_id", "version", F.col("before.version").alias("previous_version"), "loaded_at", changes).select(
        "trade_id", "version", "c.field", "previous_version", "c.old_value", "c.new_value", "loaded_at"
    )


def _text(column: str) -> Column:
    return F.col(column).cast("string")


def lost_to_invalid_amendments(messages: DataFrame) -> DataFrame:
    """Trades without a valid message whose highest version breaks a rule although a lower one did not."""
    details = ["source_system", "source_file_name", "loaded_at", "currency", "notional", "maturity_date", "trade_date"]
    versions = newest_per_version(messages.where("trade_id IS NOT NULL"), details).withColumn("rule", rule_disposition())
    sound = F.col("rule") == VALID_CURRENT
    latest = F.struct("version", "rule", "source_system", "source_file_name", "loaded_at")
    trades = versions.groupBy("trade_id").agg(
        F.max(F.when(F.col("version").isNotNull(), latest)).alias("latest"),
        F.max(F.when(F.col("version").isNotNull() & sound, F.struct("version", "currency", "notional"))).alias("sound"),
        F.max(F.col("version").isNull() & sound).alias("valid_without_version"),
    )
    return trades.where((F.col("latest.rule") != VALID_CURRENT) & F.col("sound").isNotNull() & ~F.col("valid_without_version")).select(
        "trade_id",
        "latest.version",
        F.col("latest.rule").alias("rejection_reason"),
        "latest.source_system",
        "latest.source_file_name",
        "latest.loaded_at",
        F.col("sound.version").alias("last_sound_version"),
        "sound.currency",
        "sound.notional",
    )
