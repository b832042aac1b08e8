"""Build runs: classify all history once, append audit rows, publish the snapshot.

A build reads the clock once (``now``) and stamps both outputs with it.  The
classified messages are written once to a work folder and both outputs
are derived from that copy, so they come from one classification and neither
is recomputed when the other is written.  The audit rows are written (and so
fixed) before they are committed, so reading the log after the append cannot
change them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.functions.staging import stage, uncastable_values
from tradesift.operators import checks
from tradesift.operators.classify import classify_placed, classify_weighted, expand_copies, place_messages, weighted_dispositions
from tradesift.operators.marts import (
    expire,
    expiry_due,
    new_audit_rows,
    rejected_from_classified,
    valid_from_classified,
)
from tradesift.plans import ingest
from tradesift.schema import AUDIT_COLUMNS, AUDIT_SCHEMA, MESSAGE_COLUMNS, MESSAGE_SCHEMA, VALID_COLUMNS, VALID_SCHEMA
from tradesift.sources.store import PendingBatch, TableStore, is_empty

MESSAGE_TABLE = "trade_messages"
CURRENT_TABLE = "current_trades"
AUDIT_TABLE = "rejection_log"
ARCHIVE_TABLE = "rejection_archive"
PLACED_TABLE = "placed_messages"

#: Schemas of the tables that a new store starts without.
STORE_SCHEMAS = ingest.STORE_SCHEMAS | {MESSAGE_TABLE: MESSAGE_SCHEMA, CURRENT_TABLE: VALID_SCHEMA, AUDIT_TABLE: AUDIT_SCHEMA}


def audit_keys(store: TableStore) -> DataFrame:
    """Keys already logged: the live log plus the archive, so archived keys stay visible."""
    live = store.read(AUDIT_TABLE).select("trade_id", "version", "source_file_name")
    if store.has_commits(ARCHIVE_TABLE):
        live = live.unionByName(store.read(ARCHIVE_TABLE).select("trade_id", "version", "source_file_name"))
    return live


def append_audit(store: TableStore, classified: DataFrame, now, null_safe: bool = False) -> PendingBatch:
    """Append this build's new rejections; returns the committed batch."""
    candidates = rejected_from_classified(classified, now)
    rows = new_audit_rows(candidates, audit_keys(store), null_safe=null_safe).select(*AUDIT_COLUMNS)
    return store.append(AUDIT_TABLE, rows)


def publish_valid(store: TableStore, classified: DataFrame, now, as_of) -> PendingBatch:
    return store.publish(CURRENT_TABLE, valid_from_classified(classified, now, as_of).select(*VALID_COLUMNS))


def stored_classification(store: TableStore) -> DataFrame:
    """The classification of the store's message table, compared anew only after messages were added.

    How messages compare depends on nothing but the messages, so the result is kept in the
    store.  A build that finishes a stopped one, or that has no new messages, reads it there.
    """
    tag = f"{PLACED_TABLE} from {MESSAGE_TABLE} up to {store.last_commit(MESSAGE_TABLE)}"
    if not store.has_tag(tag):
        store.publish(PLACED_TABLE, place_messages(store.read(MESSAGE_TABLE)), tag=tag)
    return classify_placed(store.read(PLACED_TABLE))


@dataclass
class BuildResult:
    current: DataFrame
    appended: DataFrame
    classified: DataFrame


def build_marts(
    store: TableStore, messages: DataFrame, now, as_of, currencies=None, null_safe: bool = False, classified: DataFrame | None = None
) -> BuildResult:
    """One build: audit append, then snapshot publication, from one classification.

    ``classified`` is the classification of ``messages``, if there is one already.
    Staging and classification are exposed as the temporary views
    ``stg_trades`` and ``int_trade_classification`` for ad-hoc queries.
    """
    messages.createOrReplaceTempView("stg_trades")
    if classified is None:
        classified = classify_weighted(messages, currencies)
    expand_copies(weighted_dispositions(classified), "n").drop("n", "_copy").createOrReplaceTempView("int_trade_classification")
    appended = append_audit(store, classified, now, null_safe=null_safe)
    current = publish_valid(store, classified, now, as_of)
    return BuildResult(store.read_batch(current), store.read_batch(appended), classified)


def sweep_expired(store: TableStore, as_of) -> DataFrame:
    """Publish the expiry sweep of the current table; skip the rewrite when no row changes."""
    current = store.read(CURRENT_TABLE)
    if is_empty(current.where(expiry_due(as_of))):
        return current
    return store.read_batch(store.publish(CURRENT_TABLE, expire(current, as_of).select(*VALID_COLUMNS)))


@dataclass
class GateOutcome:
    """The current table after a gated sweep, and the checks that blocked it."""

    current: DataFrame
    report: list
    failed: list[str] = field(default_factory=list)

    def raise_if_failed(self) -> "GateOutcome":
        if self.failed:
            raise checks.ChecksFailed(self.failed)
        return self


def gated_expiry(store: TableStore, staging: DataFrame, classified: DataFrame, as_of) -> GateOutcome:
    """Run the sixteen checks on the tables as they are, then sweep only if all pass."""
    suite = checks.check_suite(
        staging, weighted_dispositions(classified, keep=["trade_id"]), store.read(CURRENT_TABLE), store.read(AUDIT_TABLE)
    )
    rows = suite.results()
    failed = sorted(r.check_name for r in rows if r.failures > 0)
    if failed:
        return GateOutcome(store.read(CURRENT_TABLE), rows, failed)
    return GateOutcome(sweep_expired(store, as_of), rows, [])


def archive_rejections(store: TableStore, cutoff) -> DataFrame:
    """Move audit rows with rejected_at before ``cutoff`` to the archive, in one commit.

    The archive batch and the new live snapshot become visible together; the
    archived keys stay visible to later appends through ``audit_keys``.
    """
    from tradesift.operators.marts import ts_literal

    log = store.read(AUDIT_TABLE)
    old = F.col("rejected_at") < ts_literal(cutoff)
    moved = store.write_batch(ARCHIVE_TABLE, log.where(old).select(*AUDIT_COLUMNS))
    kept = store.write_batch(AUDIT_TABLE, log.where(~old | F.col("rejected_at").isNull()).select(*AUDIT_COLUMNS), kind="snapshot")
    store.commit(moved, kept)
    return store.read_batch(moved)


def cluster_by_trade(store: TableStore, table: str, partitions: int) -> DataFrame:
    """Rewrite ``table`` range-partitioned and sorted by trade_id as a new snapshot.

    Each file then covers a narrow trade_id range and its row groups carry
    min/max statistics, so a lookup of one trade_id prunes most files and row
    groups through Parquet filter pushdown.
    """
    current = store.read(table)
    clustered = current.repartitionByRange(partitions, F.col("trade_id").asc_nulls_first()).sortWithinPartitions(
        F.col("trade_id").asc_nulls_first(), F.col("version").asc_nulls_first()
    )
    return store.read_batch(store.publish(table, clustered))


# --- the daily run ------------------------------------------------------------

REPORT_SCHEMA = "step string, status string, rows bigint, detail string"
REPORT_TABLE = "run_reports"


class DailyRunFailed(RuntimeError):
    """Raised after a daily run whose report, already stored, has failed steps."""

    def __init__(self, steps: list[tuple]):
        super().__init__("; ".join(f"{step}: {detail}" for step, _, _, detail in steps))
        self.steps = steps


def stage_new_messages(store: TableStore) -> dict[str, int]:
    """Type the raw rows loaded since the last staging, once, into the lasting message table.

    A value that does not convert becomes NULL, so its message still counts.  Returns
    how many values of each field that happened to.
    """
    raw, tag = store.unprocessed(ingest.RAW_TABLE, MESSAGE_TABLE)
    if raw is None:
        return {}
    store.append(MESSAGE_TABLE, stage(raw, strict=False).select(*MESSAGE_COLUMNS), tag=tag)
    return {r.field: r["count"] for r in uncastable_values(raw).groupBy("field").count().collect()}


def daily_run(store: TableStore, listing: DataFrame, lines: DataFrame, now, as_of) -> DataFrame:
    """Load, stage, build, check and sweep over tables that last; one report row per step.

    The store's message table holds every message received so far (its base is the history
    from before the first run).  Each run adds what it loads and builds from the whole
    table, so a run without new files publishes what the one before it did, from the same
    classification.  Staging follows
    the commit log: if a run stops after loading, the next one stages and builds its messages too.

    A quarantined file, or a value that does not convert, is reported by the run that meets
    it, and all else is still loaded and built.  The checks run after publication and gate the
    expiry sweep.  The report is stored in any case.  If a step failed, the run then raises
    ``DailyRunFailed``, so that a scheduler sees it.
    """
    return _after_load(store, ingest.load_inbox(store, listing, lines, now), now, as_of)


def daily_folder_run(store: TableStore, folder: str, now, as_of) -> DataFrame:
    """``daily_run`` over a folder of message files."""
    return _after_load(store, ingest.load_folder(store, folder, now), now, as_of)


def _after_load(store: TableStore, loaded: ingest.LoadResult, now, as_of) -> DataFrame:
    steps = _daily_steps(store, loaded, now, as_of)
    report = store.read_batch(store.append(REPORT_TABLE, store.spark.createDataFrame(steps, REPORT_SCHEMA)))
    failed = [s for s in steps if s[1] == "FAIL"]
    if failed:
        raise DailyRunFailed(failed)
    return report


def _daily_steps(store: TableStore, loaded: ingest.LoadResult, now, as_of) -> list[tuple]:
    steps = [("load", "FAIL" if loaded.quarantined else "PASS", loaded.report.count(), ", ".join(loaded.quarantined))]
    bad = stage_new_messages(store)
    detail = "values do not convert in: " + ", ".join(sorted(bad)) if bad else ""
    steps.append(("stage", "FAIL" if bad else "PASS", sum(bad.values()), detail))
    messages = store.read(MESSAGE_TABLE)
    result = build_marts(store, messages, now, as_of, classified=stored_classification(store))
    steps.append(("build", "PASS", result.current.count(), f"{result.appended.count()} audit rows appended"))
    gate = gated_expiry(store, messages, result.classified, as_of)
    steps.append(("checks", "FAIL" if gate.failed else "PASS", len(gate.failed), ", ".join(gate.failed)))
    steps.append(("expire", "SKIPPED" if gate.failed else "PASS", gate.current.count(), ""))
    return steps
