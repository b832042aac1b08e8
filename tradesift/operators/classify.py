"""Message classification: every message gets exactly one of seven dispositions.

Rules, first true wins:

1. version below the trade's highest version over all history: REJECTED_LOWER_VERSION
2. not the newest message of its trade and version: SUPERSEDED_SAME_VERSION
3. notional <= 0: REJECTED_INVALID_NOTIONAL
4. currency not exactly an allowed code: REJECTED_INVALID_CURRENCY
5. maturity_date < trade_date: REJECTED_INVALID_DATES
6. maturity_date before the date of loaded_at: REJECTED_PAST_MATURITY
7. otherwise VALID_CURRENT

A NULL operand never triggers a rule.  "Newest" orders by event_timestamp
(NULL newest), then loaded_at, then source_file_name, then the remaining
columns, each descending with NULL first.

Scale design: a single trade can hold a large share of all messages, and exact
re-deliveries can repeat one row many times.  So the plan never puts a trade
into one window task.  Only the newest message of a trade's highest version, and
the newest one without a version, can be anything but lower or superseded.
``classify_weighted`` finds their times from narrow rows, and one join compares each
message with them; its result is written once.  Only messages that share the newest
time with others are compared column by column: their exact copies are collapsed into
``(row, copies)`` groups (``classify_groups``).  Queries that only count
dispositions work on the weighted rows directly; queries that need one row per
message expand the copies at the end, where they are; only very large copy counts go
through an exchange that spreads them over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesift.operators.joins import join_null_safe
from tradesift.schema import (
    DEFAULT_CURRENCIES,
    INVALID_CURRENCY,
    INVALID_DATES,
    INVALID_NOTIONAL,
    LOWER_VERSION,
    MESSAGE_COLUMNS,
    PAST_MATURITY,
    SUPERSEDED,
    VALID_CURRENT,
)

# Recency order within a (trade_id, version) group, most significant first.
RECENCY_ORDER = [
    "event_timestamp",
    "loaded_at",
    "source_file_name",
    "trade_date",
    "maturity_date",
    "counterparty",
    "instrument_type",
    "notional",
    "currency",
    "price",
    "status",
    "source_system",
]

# Marks messages that share the newest time of their trade and version with others.
_TIED = "TIED"

# Largest number of copies one output task expands before the work is split.
EXPAND_CHUNK = 1 << 20


def recency_key() -> Column:
    """Struct whose maximum is the newest row: each column descending, NULL first."""
    fields = []
    for c in RECENCY_ORDER:
        fields.append(F.col(c).isNull().alias(f"{c}_is_null"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def message_groups(messages: DataFrame) -> DataFrame:
    """Distinct messages with their number of exact copies (NULL equals NULL)."""
    return messages.groupBy(*MESSAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _currency_rule(currencies: list[str] | None, supported_col: str | None) -> Column:
    cur = F.col("currency")
    if supported_col is not None:
        return cur.isNotNull() & F.col(supported_col).isNull()
    if currencies is None:
        currencies = DEFAULT_CURRENCIES
    if not currencies:
        return cur.isNotNull()
    return ~cur.isin(list(currencies))


def rule_disposition(currencies: list[str] | None = None, supported_col: str | None = None) -> Column:
    """Disposition from the row's own values (rules 3 to 7)."""
    return (
        F.when(F.col("notional") <= 0, F.lit(INVALID_NOTIONAL))
        .when(_currency_rule(currencies, supported_col), F.lit(INVALID_CURRENCY))
        .when(F.col("maturity_date") < F.col("trade_date"), F.lit(INVALID_DATES))
        .when(F.col("maturity_date") < F.to_date("loaded_at"), F.lit(PAST_MATURITY))
        .otherwise(F.lit(VALID_CURRENT))
    )


def supported_codes(currency_codes: DataFrame) -> DataFrame:
    """Allowed codes from the reference table: rows with supported = true."""
    return currency_codes.where(F.col("supported")).select(
        F.col("currency_code").alias("_supported_code")
    ).distinct()


def newest_per_trade(messages: DataFrame) -> DataFrame:
    """Per trade_id: its highest version, that version's newest message, and the newest message without a version."""
    numbered = F.when(F.col("version").isNotNull(), F.struct("version", recency_key().alias("newest")))
    return messages.groupBy("trade_id").agg(
        F.max(numbered).alias("_highest"), F.max(F.when(F.col("version").isNull(), recency_key())).alias("_unversioned")
    )


def classify_groups(
    groups: DataFrame,
    currencies: list[str] | None = None,
    currency_codes: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Classify distinct messages.

    Adds ``max_version_for_trade`` and two dispositions: ``first_disposition``
    for the first copy of the row and ``other_disposition`` for the remaining
    ``copies - 1`` copies.  If ``groups`` are only some of the messages,
    ``history`` gives all those that they are compared with.
    """
    if currencies is None and currency_codes is None:
        currencies = DEFAULT_CURRENCIES
    g = join_null_safe(groups, newest_per_trade(groups if history is None else history), ["trade_id"])
    supported_col = None
    if currency_codes is not None:
        codes = supported_codes(currency_codes)
        g = g.join(codes, F.col("currency") == F.col("_supported_code"), "left")
        supported_col = "_supported_code"
    lower = F.col("version") < F.col("_highest.version")
    newest = F.when(F.col("version").isNull(), F.col("_unversioned")).otherwise(F.col("_highest.newest"))
    out = g.withColumns({
        "max_version_for_trade": F.col("_highest.version"),
        "first_disposition": F.when(lower, F.lit(LOWER_VERSION))
        .when(recency_key() != newest, F.lit(SUPERSEDED))
        .otherwise(rule_disposition(currencies, supported_col)),
        "other_disposition": F.when(lower, F.lit(LOWER_VERSION)).otherwise(F.lit(SUPERSEDED)),
    })
    drop = ["_highest", "_unversioned"] + ([supported_col] if supported_col else [])
    return out.drop(*drop)


def newest_times(messages: DataFrame) -> DataFrame:
    """Per trade_id: when the newest messages of its highest version, and of those without a version, came, and how many share that time."""
    times = ["event_timestamp", "loaded_at"]  # the first columns of the recency order
    counts = messages.groupBy("trade_id", "version", *times).agg(F.count(F.lit(1)).alias("n"))
    newest = F.struct(_times(), "n")
    return counts.groupBy("trade_id").agg(
        F.max(F.when(F.col("version").isNotNull(), F.struct("version", newest.alias("newest")))).alias("_highest"),
        F.max(F.when(F.col("version").isNull(), newest)).alias("_unversioned"),
    )


def _times() -> Column:
    fields = [[F.col(c).isNull().alias(f"{c}_is_null"), F.col(c).alias(c)] for c in RECENCY_ORDER[:2]]
    return F.struct(*fields[0], *fields[1]).alias("at")


def classify_weighted(
    messages: DataFrame, currencies: list[str] | None = None, currency_codes: DataFrame | None = None
) -> DataFrame:
    """All messages with ``copies`` and the two dispositions of ``classify_groups``; copies may also stand in rows of their own.

    The messages are shuffled once and written once, so several queries can read the result.
    """
    from tradesift.session import materialize

    return classify_placed(materialize(place_messages(messages), "placed_messages"), currencies, currency_codes)


def place_messages(messages: DataFrame) -> DataFrame:
    """Each message with ``_place``: lower, superseded, tied with others for the newest time, or NULL for a trade's newest.

    This is the part of the classification that compares messages with each other.
    """
    compared = join_null_safe(messages.select(*MESSAGE_COLUMNS), newest_times(messages), ["trade_id"])
    newest = F.when(F.col("version").isNull(), F.col("_unversioned")).otherwise(F.col("_highest.newest"))
    place = (
        F.when(F.col("version") < F.col("_highest.version"), F.lit(LOWER_VERSION))
        .when(_times() != newest["at"], F.lit(SUPERSEDED))
        .when(newest["n"] > 1, F.lit(_TIED))
    )
    return compared.select(*MESSAGE_COLUMNS, place.alias("_place"))


def classify_placed(
    placed: DataFrame, currencies: list[str] | None = None, currency_codes: DataFrame | None = None
) -> DataFrame:
    """The result of ``classify_weighted`` from written messages of ``place_messages``."""
    alone, supported_col = placed.where(F.col("_place").isNull() | (F.col("_place") != _TIED)), None
    if currency_codes is not None:
        alone = alone.join(F.broadcast(supported_codes(currency_codes)), F.col("currency") == F.col("_supported_code"), "left")
        supported_col = "_supported_code"
    first = F.coalesce("_place", rule_disposition(currencies, supported_col)).alias("first_disposition")
    alone = alone.select(*MESSAGE_COLUMNS, F.lit(1).cast("long").alias("copies"), first, F.lit(SUPERSEDED).alias("other_disposition"))
    tied = classify_groups(message_groups(placed.where(F.col("_place") == _TIED)), currencies, currency_codes)
    return alone.unionByName(tied.select(*alone.columns))


def weighted_dispositions(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (distinct message, disposition) with ``n`` = how many copies get it."""
    keep = keep if keep is not None else MESSAGE_COLUMNS
    parts = F.array(
        F.struct(F.col("first_disposition").alias("disposition"), F.lit(1).cast("long").alias("n")),
        F.struct(
            F.col("other_disposition").alias("disposition"),
            (F.col("copies") - 1).cast("long").alias("n"),
        ),
    )
    return (
        classified.select(*keep, F.explode(parts).alias("_d"))
        .where(F.col("_d.n") > 0)
        .select(*keep, "_d.disposition", "_d.n")
    )


def expand_copies(df: DataFrame, count_col: str, index_col: str = "_copy", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a 1-based ``index_col``.

    Each row is first cut into chunks of at most ``chunk`` copies, and a hash
    exchange on (row, chunk) spreads the chunks over tasks before they are
    expanded, so one huge copy group never lands in a single task.  The
    exchange is one pass over the (pre-expansion) rows.
    """
    n = F.col(count_col).cast("long")
    last_chunk = F.floor((n - 1) / F.lit(chunk)).cast("long")
    chunked = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    spread = chunked.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    first = F.col("_chunk") * chunk + 1
    last = F.least((F.col("_chunk") + 1) * chunk, n)
    return spread.withColumn(index_col, F.explode(F.sequence(first, last))).drop("_chunk")


def expand_groups(groups: DataFrame, rows: Callable[[DataFrame], DataFrame], chunk: int = EXPAND_CHUNK) -> DataFrame:
    """``rows(groups)``, each row repeated as often as its column ``n`` says.

    Rows are repeated in the task that holds them.  Only groups of more than
    ``chunk`` copies are taken apart and spread over tasks first.
    """
    few = rows(groups.where(F.col("copies") <= chunk))
    few = few.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
    # One row at most for every ``chunk`` messages, so a join in ``rows`` need not shuffle its other side for them.
    many = expand_copies(rows(F.broadcast(groups.where(F.col("copies") > chunk))), "n", chunk=chunk)
    return few.unionByName(many).drop("n", "_copy")


def classify(
    messages: DataFrame,
    currencies: list[str] | None = None,
    currency_codes: DataFrame | None = None,
) -> DataFrame:
    """One row per input message (repeats included): the 14 columns plus ``disposition``."""
    classified = classify_weighted(messages, currencies, currency_codes)
    return expand_groups(classified, weighted_dispositions).select(*MESSAGE_COLUMNS, "disposition")


def rank_within_version(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each message with its trade's highest version and its 1-based rank in (trade_id, version).

    Ranks are computed without gathering a trade or a version into one task: the
    messages are range-partitioned by (trade_id, version, recency), and at random
    among exact copies, so a large group is cut into ordered segments on several
    partitions.  The partition assignment is written once, which fixes it.  A
    message's rank is its place in its own segment, plus the messages of its
    group in earlier segments.  Only a group or trade that crosses from one
    segment to the next needs anything from other segments, so there are fewer
    such rows than partitions, and they are broadcast.
    """
    from tradesift.session import materialize

    spark = messages.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("trade_id").asc_nulls_first(), F.col("version").asc_nulls_first(), F.col("_key").desc(), F.rand(1)]
    ranged = messages.select(*MESSAGE_COLUMNS).withColumn("_key", recency_key()).repartitionByRange(n, *order)
    ranged = materialize(ranged.drop("_key").withColumn("_segment", F.spark_partition_id()), "ranked_segments")

    totals = ranged.groupBy("trade_id", "version", "_segment").agg(F.count(F.lit(1)).alias("_total"))
    earlier = Window.partitionBy("trade_id", "version").orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.sum("_total").over(earlier)).where("_offset IS NOT NULL").drop("_total")
    tops = ranged.groupBy("trade_id", "_segment").agg(F.max("version").alias("_top"))
    trade = Window.partitionBy("trade_id")
    crossing = tops.withColumns({"_highest": F.max("_top").over(trade), "_segments": F.count(F.lit(1)).over(trade)})
    crossing = crossing.where("_segments > 1").select("trade_id", "_segment", "_highest")

    own = Window.partitionBy("_segment", "trade_id")
    place = F.row_number().over(Window.partitionBy("_segment", "trade_id", "version").orderBy(F.desc("_key")))
    ranked = ranged.withColumn("_key", recency_key()).withColumns({"_place": place, "_own_top": F.max("version").over(own)})
    ranked = join_null_safe(ranked.drop("_key"), F.broadcast(offsets), ["trade_id", "version", "_segment"], "left")
    ranked = join_null_safe(ranked, F.broadcast(crossing), ["trade_id", "_segment"], "left")
    return ranked.select(
        *MESSAGE_COLUMNS,
        F.coalesce("_highest", "_own_top").alias("max_version_for_trade"),
        (F.coalesce("_offset", F.lit(0)) + F.col("_place")).cast("int").alias("rn_within_version"),
    )


def max_version_per_trade(messages: DataFrame) -> DataFrame:
    """Per trade_id: greatest non-NULL version, message count and NULL-version count."""
    return messages.groupBy("trade_id").agg(
        F.max("version").alias("max_version"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("version").isNull()).alias("null_versions"),
    )
