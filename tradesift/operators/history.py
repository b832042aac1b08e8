"""What a build every morning would have seen: history replays without re-running builds.

Running one classification per build over a growing history costs builds x
history.  Instead each distinct message gets the build indexes at which its
disposition changes:

* ``v``: first build that sees it (first build time after its loaded_at);
* ``s``: first build at which a newer message of its trade and version is
  visible (from then on it is superseded);
* ``l``: first build at which a higher version of its trade is visible (from
  then on it is a lower version).

Both ``s`` and ``l`` come from per-build maxima, one row per (key, build), so
their size is bounded by the number of builds per key; they are attached to
messages as short arrays of steps.  Between ``v`` and ``min(s, l)`` the first
copy of a message has its rule disposition and the other copies are
superseded.  Counts per build are then sums of +/- events and a running total
over the builds.  The only windows without a partition key run over one row
per build or per calendar day, which is bounded by time, not by data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesift.operators.classify import expand_groups, message_groups, recency_key, rule_disposition
from tradesift.operators.joins import join_null_safe
from tradesift.operators.marts import date_literal
from tradesift.session import materialize
from tradesift.schema import (
    AUDIT_COLUMNS,
    AUDIT_KEY,
    LOWER_VERSION,
    MESSAGE_COLUMNS,
    REJECTION_PREFIX,
    VALID_CURRENT,
)

BUILD_HOUR = "07:00:00"


def daily_builds(spark, first_day, last_day, at: str = BUILD_HOUR) -> DataFrame:
    """One build per day at ``at`` o'clock, indexed from 0."""
    days = spark.range(1).select(F.explode(F.sequence(date_literal(first_day), date_literal(last_day))).alias("run_date"))
    return days.select(
        (F.datediff("run_date", date_literal(first_day))).cast("int").alias("idx"),
        "run_date",
        F.to_timestamp_ntz(F.concat(F.col("run_date").cast("string"), F.lit(" " + at))).alias("build_at"),
    )


def index_builds(build_times: DataFrame, col: str = "build_at") -> DataFrame:
    """Distinct build times with a 0-based index in time order (one row per build)."""
    distinct = build_times.select(F.col(col).alias("build_at")).where(F.col("build_at").isNotNull()).distinct()
    return distinct.select(
        (F.row_number().over(Window.orderBy("build_at")) - 1).cast("int").alias("idx"),
        "build_at",
        F.to_date("build_at").alias("run_date"),
    )


def first_build_after(times: DataFrame, builds: DataFrame) -> DataFrame:
    """For each distinct ``loaded_at`` of ``times``: index of the first build strictly after it.

    Arrival times are one per file.  Builds on the same day are matched by an
    equi-join on the day; otherwise the first build of a later day comes from
    a table with one row per arrival or build day.
    """
    arrivals = times.select("loaded_at").where(F.col("loaded_at").isNotNull()).distinct().withColumn(
        "day", F.to_date("loaded_at")
    )
    b = builds.select("idx", "build_at", F.to_date("build_at").alias("day"))
    same_day = (
        arrivals.join(b, "day")
        .where(F.col("build_at") > F.col("loaded_at"))
        .groupBy("loaded_at")
        .agg(F.min("idx").alias("same_day_idx"))
    )
    per_day = b.groupBy("day").agg(F.min("idx").alias("first_idx"))
    days = (
        arrivals.select("day")
        .unionByName(per_day.select("day"))
        .distinct()
        .join(per_day, "day", "left")
    )
    later = F.min("first_idx").over(Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1))
    next_day = days.select("day", later.alias("next_day_idx"))
    return (
        arrivals.join(next_day, "day", "left")
        .join(same_day, "loaded_at", "left")
        .select("loaded_at", F.coalesce("same_day_idx", "next_day_idx").alias("v"))
    )


def _steps(df: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Per key: the builds at which it gets new rows, with the largest new ``value`` of each.

    One row per (key, build) survives the first aggregate, so the array holds
    at most one entry per build.  The first entry whose value exceeds a bound
    is also the first build at which the running maximum exceeds it, so no
    running maximum is needed.  A key's only row has nothing above it and needs no steps.
    """
    per = df.groupBy(*keys, "v").agg(F.max(value).alias("m"), F.count(F.lit(1)).alias("n"))
    steps = F.array_sort(F.collect_list(F.struct("v", "m")))
    return per.groupBy(*keys).agg(F.when(F.sum("n") > 1, steps).alias(name))


def _first_step_above(steps: str, bound: Column) -> Column:
    hit = F.try_element_at(F.filter(F.col(steps), lambda s: s["m"] > bound), F.lit(1))
    return hit["v"]


def timeline(messages: DataFrame, builds: DataFrame, currencies=None) -> DataFrame:
    """Distinct messages with copies, rule disposition and build indexes v, s, l.

    ``s`` and ``l`` are NULL when the change never happens; messages that no
    build sees are dropped.
    """
    groups = message_groups(messages)
    # One row per arrival time.  Once written its size is known, so a small one is joined without shuffling the messages.
    seen_at = materialize(first_build_after(messages, builds), "arrival_times")
    vis = groups.join(seen_at, "loaded_at").where(F.col("v").isNotNull())
    # Three branches read the visible messages: write them once.
    vis = materialize(vis, "visible_messages")
    lower_steps = _steps(vis.where(F.col("version").isNotNull()), ["trade_id"], F.col("version"), "_lsteps")
    # Whole messages are compared, so they are brought together once for both aggregates of the steps.
    together = vis.repartition("trade_id", "version")
    newer_steps = _steps(together, ["trade_id", "version"], recency_key(), "_ssteps")
    steps = join_null_safe(newer_steps, lower_steps, ["trade_id"], "left")
    t = join_null_safe(vis, steps, ["trade_id", "version"], "left")
    s_raw = _first_step_above("_ssteps", recency_key())
    l_raw = _first_step_above("_lsteps", F.col("version"))
    return t.select(
        *MESSAGE_COLUMNS,
        "copies",
        rule_disposition(currencies).alias("rule"),
        "v",
        F.when(s_raw.isNotNull(), F.greatest(F.col("v"), s_raw)).alias("s"),
        F.when(l_raw.isNotNull(), F.greatest(F.col("v"), l_raw)).alias("l"),
    )


def _end(s: str, l: str) -> Column:
    """First build after the message's own-rule phase: min(s, l), NULL meaning never.

    ``least`` skips NULLs, which here is exactly "the earlier of the changes that happen".
    """
    return F.least(F.col(s), F.col(l))


def daily_state_history(messages: DataFrame, first_day, last_day) -> DataFrame:
    """Counts a build each morning would have reported, for every day of the span."""
    spark = messages.sparkSession
    builds = daily_builds(spark, first_day, last_day)
    t = timeline(messages, builds)
    e = _end("s", "l")
    is_valid = F.col("rule") == VALID_CURRENT
    rejected_rule = F.col("rule").startswith(REJECTION_PREFIX)
    # First build whose run date is after the maturity date (expired from then on).
    mat_idx = F.datediff(F.date_add("maturity_date", 1), date_literal(first_day))
    exp_start = F.when(mat_idx.isNotNull(), F.greatest(F.col("v"), mat_idx))
    act_end = F.least(e, exp_start)
    c = F.col("copies")
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def ev(idx: Column, **deltas) -> Column:
        fields = [idx.cast("int").alias("idx")]
        for name in ("messages", "valid", "active", "expired", "superseded", "rejected"):
            fields.append(deltas.get(name, zero).cast("long").alias(name))
        return F.struct(*fields)

    valid_phase = is_valid & (F.col("v") < F.coalesce(e, F.lit(1 << 30)))
    events = F.array(
        ev(F.col("v"), messages=c),
        F.when(valid_phase, ev(F.col("v"), valid=one)),
        F.when(valid_phase & e.isNotNull(), ev(e, valid=-one)),
        # active from v until expiry or the end of the valid phase
        F.when(valid_phase & (act_end.isNull() | (F.col("v") < act_end)), ev(F.col("v"), active=one)),
        F.when(valid_phase & act_end.isNotNull() & (F.col("v") < act_end), ev(act_end, active=-one)),
        # expired from max(v, maturity + 1) until the end of the valid phase
        F.when(valid_phase & exp_start.isNotNull() & (e.isNull() | (exp_start < e)), ev(exp_start, expired=one)),
        F.when(valid_phase & exp_start.isNotNull() & e.isNotNull() & (exp_start < e), ev(e, expired=-one)),
        # first copy superseded between s and l
        F.when(F.col("s").isNotNull() & (F.col("l").isNull() | (F.col("s") < F.col("l"))), ev(F.col("s"), superseded=one)),
        F.when(F.col("s").isNotNull() & F.col("l").isNotNull() & (F.col("s") < F.col("l")), ev(F.col("l"), superseded=-one)),
        # other copies superseded from v until l
        F.when(c > 1, ev(F.col("v"), superseded=c - 1)),
        F.when((c > 1) & F.col("l").isNotNull(), ev(F.col("l"), superseded=-(c - 1))),
        # first copy rejected by its own rule from v until min(s, l)
        F.when(rejected_rule & (F.col("v") < F.coalesce(e, F.lit(1 << 30))), ev(F.col("v"), rejected=one)),
        F.when(rejected_rule & e.isNotNull() & (F.col("v") < e), ev(e, rejected=-one)),
        # every copy is a lower version from l on
        F.when(F.col("l").isNotNull(), ev(F.col("l"), rejected=c)),
    )
    deltas = (
        t.select(F.explode(events).alias("e"))
        .where(F.col("e").isNotNull())
        .select("e.*")
        .groupBy("idx")
        .agg(*[F.sum(n).alias(n) for n in ("messages", "valid", "active", "expired", "superseded", "rejected")])
    )
    names = ("messages", "valid", "active", "expired", "superseded", "rejected")
    j = builds.join(deltas, "idx", "left")
    w = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    out = j.select("idx", "run_date", *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(w).cast("long").alias(n) for n in names])
    return out.select(
        "run_date",
        "messages",
        F.col("valid").alias("valid_trades"),
        F.col("active").alias("active_trades"),
        F.col("expired").alias("expired_trades"),
        F.col("superseded").alias("superseded_messages"),
        F.col("rejected").alias("rejected_messages"),
    )


def _fact() -> list[Column]:
    return [F.col("status").alias("booking_status") if c == "status" else F.col(c) for c in MESSAGE_COLUMNS]


def _part(reason: Column, n: Column, first: Column, last: Column) -> Column:
    """Rows to log: ``n`` copies with ``reason`` at every build from ``first`` to ``last``."""
    return F.struct(
        reason.alias("reason"), n.cast("long").alias("n"), first.cast("int").alias("b"), last.cast("int").alias("b_end")
    )


def replay_audit_runs(messages: DataFrame, first_day, last_day) -> DataFrame:
    """The audit log one build every morning would have written, from an empty log.

    A fully keyed message set (trade_id, version, source_file_name) is logged
    once, by the first build that rejects any of its rows, with that build's
    reasons; rows with a NULL key part are logged by every build that rejects
    them.
    """
    spark = messages.sparkSession
    builds = daily_builds(spark, first_day, last_day)
    n_builds = F.datediff(date_literal(last_day), date_literal(first_day)) + 1
    e = _end("s", "l")
    never = F.lit(1 << 30)
    rejected_rule = F.col("rule").startswith(REJECTION_PREFIX)
    own_phase_nonempty = F.col("v") < F.coalesce(e, never)
    first_rej = F.when(rejected_rule & own_phase_nonempty, F.col("v")).otherwise(F.col("l"))
    # Messages that no build rejects are never logged.
    t = materialize(timeline(messages, builds).withColumn("_f", first_rej).where("_f IS NOT NULL"), "timeline")
    keyed = F.col("trade_id").isNotNull() & F.col("version").isNotNull() & F.col("source_file_name").isNotNull()

    # Fully keyed: the first build that rejects any row of the key logs it.
    # Most keys have one message, whose own first rejection it is; only the others' are looked up.
    first_log = t.where(keyed).groupBy(*AUDIT_KEY).agg(F.min("_f").alias("_d0"), F.count(F.lit(1)).alias("_n"))
    first_log = materialize(first_log.where("_n > 1").drop("_n"), "first_logged")
    in_own = rejected_rule & (F.col("v") <= F.col("d0")) & (F.col("d0") < F.coalesce(e, never))
    is_lower = F.col("l").isNotNull() & (F.col("d0") >= F.col("l"))
    d0 = F.col("d0")
    parts = F.array(
        F.when(in_own, _part(F.col("rule"), F.lit(1), d0, d0)),
        F.when(~in_own & is_lower, _part(F.lit(LOWER_VERSION), F.lit(1), d0, d0)),
        F.when(is_lower & (F.col("copies") > 1), _part(F.lit(LOWER_VERSION), F.col("copies") - 1, d0, d0)),
    )

    # A NULL key part never matches: every rejecting build logs the row again.
    last = n_builds - 1
    uparts = F.array(
        F.when(rejected_rule & own_phase_nonempty, _part(F.col("rule"), F.lit(1), F.col("v"), F.coalesce(e, last + 1) - 1)),
        F.when(F.col("l").isNotNull(), _part(F.lit(LOWER_VERSION), F.col("copies"), F.col("l"), last)),
    )

    def logged(groups: DataFrame) -> DataFrame:
        keyed_rows = groups.where(keyed).join(first_log, AUDIT_KEY, "left").withColumn("d0", F.coalesce("_d0", "_f"))
        rows = keyed_rows.select(*MESSAGE_COLUMNS, F.explode(parts).alias("p")).unionByName(
            groups.where(~keyed).select(*MESSAGE_COLUMNS, F.explode(uparts).alias("p"))
        )
        spans = rows.where(F.col("p").isNotNull()).withColumn("b", F.explode(F.sequence(F.col("p.b"), F.col("p.b_end"))))
        return spans.where(F.col("b") <= last).withColumn("n", F.col("p.n"))

    expanded = expand_groups(t, logged)
    dated = expanded.join(builds.select(F.col("idx").alias("b"), "build_at"), "b")
    return dated.select(
        *_fact(),
        F.col("p.reason").alias("rejection_reason"),
        F.col("build_at").alias("rejected_at"),
    ).select(*AUDIT_COLUMNS)


def valid_counts_at_builds(messages: DataFrame, builds: DataFrame) -> DataFrame:
    """Per build index: VALID_CURRENT messages among those loaded before the build."""
    t = timeline(messages, builds)
    e = _end("s", "l")
    valid = (F.col("rule") == VALID_CURRENT) & (F.col("v") < F.coalesce(e, F.lit(1 << 30)))
    events = F.array(
        F.when(valid, F.struct(F.col("v").alias("idx"), F.lit(1).cast("long").alias("d"))),
        F.when(valid & e.isNotNull(), F.struct(e.alias("idx"), F.lit(-1).cast("long").alias("d"))),
    )
    deltas = t.select(F.explode(events).alias("x")).where(F.col("x").isNotNull()).groupBy("x.idx").agg(F.sum("x.d").alias("d"))
    w = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    return builds.join(deltas, "idx", "left").select(
        "idx", "build_at", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long").alias("valid_trades")
    )


def rejection_ratio_alert(audit: DataFrame, messages: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Builds whose newly logged rejections exceed ``threshold`` of the valid trades at that build."""
    builds = index_builds(audit.select(F.col("rejected_at").alias("build_at")))
    appended = audit.groupBy(F.col("rejected_at").alias("build_at")).agg(F.count(F.lit(1)).alias("appended"))
    valid = valid_counts_at_builds(messages, builds)
    j = valid.join(appended, "build_at")
    ratio = F.when(F.col("valid_trades") > 0, F.col("appended").cast("double") / F.col("valid_trades").cast("double"))
    return j.select(
        F.col("build_at").alias("rejected_at"), "appended", "valid_trades", ratio.alias("ratio")
    ).where(F.col("ratio") > threshold)

