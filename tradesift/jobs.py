"""Runnable jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (one Parquet dataset per table) and returns a DataFrame.  Jobs
that publish or append write to a fresh run folder under the shared warehouse
(see ``tradesift.session.shared_root``) and return what they wrote, read back.

Run parameters default to the daily build these tables were prepared for: the
build of 2027-01-01 at 07:00 (UTC wall clock).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesift.functions import staging
from tradesift.operators import amendments, audit, book, checks, classify, history, marts, profiling, reports
from tradesift.plans import build, ingest
from tradesift.schema import VALID_COLUMNS
from tradesift.session import fresh_folder
from tradesift.sources import inbox
from tradesift.sources.store import TableStore
from tradesift.sources.tables import read_table

RUN_TIME = "2027-01-01 07:00:00"
RUN_DATE = "2027-01-01"
RUN_DAYS = ["2026-12-29", "2026-12-30", "2026-12-31", "2027-01-01", "2027-01-02"]
LAST_BUILD = "2026-12-31 07:00:00"
ALERT_TIME = "2026-12-31 07:30:00"
HISTORY_START = "2026-07-01"
HISTORY_END = "2027-01-01"
LOAD_SPAN_END = "2026-12-31"
ARCHIVE_CUTOFF = "2026-10-01 00:00:00"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_messages")


# --- classification -----------------------------------------------------------


def classify_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message ever received with its disposition under the ordered rules (repeats kept)."""
    return classify.classify(_messages(spark, tables_dir))


def classify_with_currency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As classify_messages, with the allowed currencies read from the currency reference table."""
    codes = read_table(spark, tables_dir, "currency_codes")
    return classify.classify(_messages(spark, tables_dir), currency_codes=codes)


def rank_within_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message with its trade's highest version and its recency rank within (trade_id, version)."""
    return classify.rank_within_version(_messages(spark, tables_dir))


def max_version_per_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest version, message count and NULL-version count per trade_id."""
    return classify.max_version_per_trade(_messages(spark, tables_dir))


# --- marts --------------------------------------------------------------------


def store_for(spark: SparkSession, tables_dir: str, purpose: str) -> TableStore:
    """A fresh store for one run, starting from the published tables in ``tables_dir``."""
    bases = {
        build.CURRENT_TABLE: read_table(spark, tables_dir, "current_trades"),
        build.AUDIT_TABLE: read_table(spark, tables_dir, "rejection_log"),
        ingest.MANIFEST_TABLE: read_table(spark, tables_dir, "load_manifest"),
    }
    return TableStore(spark, fresh_folder(spark, purpose), bases=bases, schemas=ingest.STORE_SCHEMAS)


def lasting_store(spark: SparkSession, tables_dir: str, purpose: str) -> TableStore:
    """Tables for daily runs that build on each other, starting from the message history, manifest and audit log."""
    bases = {
        build.MESSAGE_TABLE: _messages(spark, tables_dir),
        build.AUDIT_TABLE: read_table(spark, tables_dir, "rejection_log"),
        ingest.MANIFEST_TABLE: read_table(spark, tables_dir, "load_manifest"),
    }
    return TableStore(spark, fresh_folder(spark, purpose), bases=bases, schemas=build.STORE_SCHEMAS)


def valid_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current-state table and publish it as one snapshot."""
    store = store_for(spark, tables_dir, "valid_trades")
    rows = marts.valid_trades(_messages(spark, tables_dir), RUN_TIME, RUN_DATE).select(*VALID_COLUMNS)
    return store.read_batch(store.publish(build.CURRENT_TABLE, rows))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rejected messages of one classification, shaped as audit rows stamped with the run time."""
    return marts.rejected_messages(_messages(spark, tables_dir), RUN_TIME)


def expire_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sweep the published current-state table; publishes only when a row changes."""
    return build.sweep_expired(store_for(spark, tables_dir, "expire_trades"), RUN_DATE)


def current_state_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What publishing a fresh build would change: REMOVED, ADDED or CHANGED keys."""
    new = marts.valid_trades(_messages(spark, tables_dir), RUN_TIME, RUN_DATE)
    return marts.current_state_diff(read_table(spark, tables_dir, "current_trades"), new)


def incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the touched trades' rows of the published table and publish the result."""
    store = store_for(spark, tables_dir, "incremental_merge")
    merged = marts.incremental_merge(
        store.read(build.CURRENT_TABLE), _messages(spark, tables_dir), LAST_BUILD, RUN_TIME, RUN_DATE
    )
    return store.read_batch(store.publish(build.CURRENT_TABLE, merged.select(*VALID_COLUMNS)))


def audit_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append this build's new rejections to the audit log; returns the rows appended."""
    store = store_for(spark, tables_dir, "audit_append")
    classified = classify.classify_weighted(_messages(spark, tables_dir))
    return store.read_batch(build.append_audit(store, classified, RUN_TIME))


def audit_append_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As audit_append, with NULL matching NULL in the key, so NULL-keyed rejections are logged once."""
    store = store_for(spark, tables_dir, "audit_append_null_safe")
    classified = classify.classify_weighted(_messages(spark, tables_dir))
    return store.read_batch(build.append_audit(store, classified, RUN_TIME, null_safe=True))


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One build: audit append and snapshot publication from one classification."""
    store = store_for(spark, tables_dir, "build_marts")
    return build.build_marts(store, _messages(spark, tables_dir), RUN_TIME, RUN_DATE).current


def gated_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks first; the sweep runs only when all sixteen pass (see ``GateOutcome.failed``)."""
    store = store_for(spark, tables_dir, "gated_expiry")
    messages = _messages(spark, tables_dir)
    classified = classify.classify_weighted(messages)
    return build.gated_expiry(store, messages, classified, RUN_DATE).current


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily entry point over the inbox and the published tables: one report row per step, or an error that names the failed ones."""
    listing, lines, _ = _inbox_tables(spark, tables_dir)
    return build.daily_run(lasting_store(spark, tables_dir, "daily_run"), listing, lines, RUN_TIME, RUN_DATE)


def consecutive_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state table after five mornings' runs over the same tables, each loading what had arrived by then."""
    listing, lines, _ = _inbox_tables(spark, tables_dir)
    store = lasting_store(spark, tables_dir, "consecutive_daily_runs")
    for day in RUN_DAYS:
        now = f"{day} 07:00:00"
        try:
            build.daily_run(store, listing.where(F.col("modified_at") <= marts.ts_literal(now)), lines, now, day)
        except build.DailyRunFailed as failed:  # as a scheduler would: report it, and run again tomorrow
            print(f"daily run of {day}: {failed}")
    return store.read(build.CURRENT_TABLE)


def archive_old_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move audit rows older than the cutoff to the archive; archived keys stay visible to appends."""
    return build.archive_rejections(store_for(spark, tables_dir, "archive_old_rejections"), ARCHIVE_CUTOFF)


def cluster_current_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the current-state table range-partitioned and sorted by trade_id."""
    store = store_for(spark, tables_dir, "cluster_current_trades")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return build.cluster_by_trade(store, build.CURRENT_TABLE, partitions)


def active_notional_after_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active notional per currency of a fresh build of the whole message history."""
    fresh = marts.valid_trades(_messages(spark, tables_dir), RUN_TIME, RUN_DATE)
    return reports.active_notional_by_currency(fresh)


# --- checks -------------------------------------------------------------------


def _check_inputs(spark: SparkSession, tables_dir: str):
    staging = _messages(spark, tables_dir)
    weighted = classify.weighted_dispositions(
        classify.classify_weighted(staging), keep=["trade_id"]
    )
    return staging, weighted, read_table(spark, tables_dir, "current_trades"), read_table(spark, tables_dir, "rejection_log")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts for the twelve not-null checks across staging, classification, current state and audit."""
    return checks.not_null_failures(*_check_inputs(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trade_ids that occur on more than one current-state row."""
    return checks.duplicate_trade_ids(read_table(spark, tables_dir, "current_trades"))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispositions and trade statuses outside their accepted sets, with row counts."""
    staging, weighted, current, _ = _check_inputs(spark, tables_dir)
    return checks.unaccepted_values(weighted, current)


def check_dates_invariant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state rows that mature before they were traded."""
    return checks.invalid_dates(read_table(spark, tables_dir, "current_trades"))


def check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen checks, one row each with failures and PASS/FAIL."""
    return checks.check_suite(*_check_inputs(spark, tables_dir)).report


# --- reports ------------------------------------------------------------------


def _current_and_audit(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "current_trades"), read_table(spark, tables_dir, "rejection_log")


def status_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts: active, expired, rejected, their total, and total valid notional."""
    return reports.status_kpis(*_current_and_audit(spark, tables_dir))


def status_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, expired and rejected as shares of the headline total."""
    return reports.status_shares(*_current_and_audit(spark, tables_dir))


def headline_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display strings for the headline numbers and the status legend."""
    return reports.headline_labels(*_current_and_audit(spark, tables_dir))


def rejections_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows per reason with display labels, smallest first."""
    return reports.rejections_by_reason(read_table(spark, tables_dir, "rejection_log"))


def active_notional_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active notional per currency with a compact money label, largest first."""
    return reports.active_notional_by_currency(read_table(spark, tables_dir, "current_trades"))


def recent_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty most recent audit rows."""
    return reports.recent_rejections(read_table(spark, tables_dir, "rejection_log"))


def recent_valid_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two hundred most recently processed current-state rows."""
    return reports.recent_valid_trades(read_table(spark, tables_dir, "current_trades"))


def rejection_spike_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row when more than ten rejections were logged in the last sixty minutes."""
    return reports.rejection_spike_alert(read_table(spark, tables_dir, "rejection_log"), ALERT_TIME)


def upcoming_maturities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active trades maturing within the next thirty days."""
    return reports.upcoming_maturities(read_table(spark, tables_dir, "current_trades"), RUN_DATE)


def counterparty_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten counterparties by active notional in each currency."""
    return reports.counterparty_exposure(read_table(spark, tables_dir, "current_trades"))


def daily_rejections_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged rejections per build day and reason, with distinct trades."""
    return reports.daily_rejections_by_reason(read_table(spark, tables_dir, "rejection_log"))


def hourly_rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejections per whole hour and reason, with the hour's total and the spike flag."""
    return reports.hourly_rejection_counts(read_table(spark, tables_dir, "rejection_log"))


def currency_rejections_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged currency rejections per booking system and day, near misses apart from unsupported codes."""
    return audit.currency_rejections_by_source(read_table(spark, tables_dir, "rejection_log"))


def audit_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejections never logged, logged under another reason, or no longer made."""
    return audit.audit_log_reconciliation(read_table(spark, tables_dir, "rejection_log"), _weighted(spark, tables_dir))


# --- inbox and ingestion ------------------------------------------------------


def _inbox_tables(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "inbox_files"),
        read_table(spark, tables_dir, "feed_lines"),
        read_table(spark, tables_dir, "load_manifest"),
    )


def select_inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox files a load picks up (exact .jsonl suffix), in load order."""
    return inbox.select_inbox_files(read_table(spark, tables_dir, "inbox_files"))


def pending_inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picked-up files never loaded or quarantined; FAILED-only files are retried."""
    listing, _, manifest = _inbox_tables(spark, tables_dir)
    return inbox.pending_inbox_files(listing, manifest)


def parse_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every inbox line: BLANK, GOOD (exactly one JSON value) or BAD."""
    return inbox.parse_feed_lines(read_table(spark, tables_dir, "feed_lines"))


def file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picked-up files that a broken line rejects as a whole."""
    listing, lines, _ = _inbox_tables(spark, tables_dir)
    return inbox.file_quarantine(listing, lines)


def file_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per picked-up file: LOADED or QUARANTINED, rows parsed and rows loaded."""
    listing, lines, _ = _inbox_tables(spark, tables_dir)
    return inbox.file_load_report(listing, lines)


def late_inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that arrived more than a day after the producer time in their name."""
    return inbox.late_inbox_files(read_table(spark, tables_dir, "inbox_files"))


def raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the pending, well-formed inbox files (not written)."""
    return inbox.load_raw_messages(*_inbox_tables(spark, tables_dir), RUN_TIME)


def load_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the raw rows of pending, well-formed files to the raw table."""
    store = store_for(spark, tables_dir, "load_raw_messages")
    return store.read_batch(store.append(ingest.RAW_TABLE, raw_messages(spark, tables_dir)))


def load_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each pending file once and return this run's manifest rows.

    ``ingest.load_inbox(...).raise_for_quarantine()`` is the loud form; this job
    returns the verdicts for inspection.
    """
    listing, lines, _ = _inbox_tables(spark, tables_dir)
    store = store_for(spark, tables_dir, "load_inbox")
    return ingest.load_inbox(store, listing, lines, RUN_TIME).report


def load_named_file(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Load one named inbox file (by default the first gzipped one by name)."""
    listing, lines, _ = _inbox_tables(spark, tables_dir)
    if file_name is None:
        gz = listing.where(F.col("file_name").endswith(".jsonl.gz")).agg(F.min("file_name")).first()[0]
        file_name = gz or listing.agg(F.min("file_name")).first()[0]
    store = store_for(spark, tables_dir, "load_named_file")
    result = ingest.load_named_file(store, listing, lines, file_name, RUN_TIME)
    if result.quarantined:
        return ingest.failed_load(spark, result.quarantined)
    return result.raw


def stage_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payloads typed into the staging columns; fails when a value does not convert."""
    return staging.stage(raw_messages(spark, tables_dir), strict=True)


def stage_messages_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payloads typed into the staging columns; values that do not convert become NULL."""
    return staging.stage(raw_messages(spark, tables_dir), strict=False)


def uncastable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw value strict staging would fail on, with its file, line and key."""
    return staging.uncastable_values(raw_messages(spark, tables_dir))


def payload_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload keys outside the twelve staged ones, with line and file counts."""
    return profiling.payload_key_drift(raw_messages(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picked-up files that repeat an earlier-named file's content under a new name."""
    listing, lines, _ = _inbox_tables(spark, tables_dir)
    return profiling.redelivered_files(listing, lines)


def stale_file_redelivery_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per redelivered inbox file: messages rejected only because a newer version came before the copy."""
    listing, lines, _ = _inbox_tables(spark, tables_dir)
    loadable = inbox.file_verdicts(inbox.picked_files(listing), lines).where("bad_lines = 0").select("file_name")
    copies = profiling.redelivered_files(listing, lines).join(loadable, "file_name", "left_semi")
    arrived = staging.stage(inbox.raw_rows(loadable, lines, RUN_TIME), strict=False)
    classified = classify.classify_weighted(_messages(spark, tables_dir).unionByName(arrived))
    return audit.redelivery_impact(copies, classify.weighted_dispositions(classified))


# --- profiles of the history --------------------------------------------------


def _weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.weighted_dispositions(classify.classify_weighted(_messages(spark, tables_dir)))


def disposition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per disposition over all history."""
    return profiling.disposition_counts(_weighted(spark, tables_dir))


def file_disposition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: how its messages fared, by disposition and reason."""
    return profiling.file_disposition_summary(_weighted(spark, tables_dir))


def source_system_rejection_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejection share per booking system."""
    return profiling.source_system_rejection_rates(_weighted(spark, tables_dir))


def trade_version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trade: messages, versions, arrival span, valid and rejected rows."""
    return profiling.trade_version_summary(_weighted(spark, tables_dir))


def amendment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that each amendment changed, from what to what."""
    return amendments.amendment_changes(_messages(spark, tables_dir))


def trades_lost_to_invalid_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades that are missing because their latest version is invalid although an earlier one was sound."""
    return amendments.lost_to_invalid_amendments(_messages(spark, tables_dir))


def out_of_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that arrived after a higher version of their trade had already arrived."""
    return profiling.out_of_order_versions(_messages(spark, tables_dir))


def exact_duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once with every column identical."""
    return profiling.exact_duplicate_messages(_messages(spark, tables_dir))


def near_miss_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency values rejected only because of letter case or surrounding white space."""
    return profiling.near_miss_currencies(_messages(spark, tables_dir))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival delay percentiles per booking system."""
    return profiling.arrival_lag_quantiles(_messages(spark, tables_dir))


def approx_distinct_trades_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trades touched per load day."""
    return profiling.approx_distinct_trades_per_day(_messages(spark, tables_dir))


def notional_quantiles_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate notional percentiles per currency."""
    return profiling.notional_quantiles_by_currency(_messages(spark, tables_dir))


def audit_key_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit keys logged more than once (NULL keys, repeats within a build)."""
    return profiling.audit_key_repeats(read_table(spark, tables_dir, "rejection_log"))


def manifest_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose manifest row count disagrees with the rows present, and unmanifested files."""
    return profiling.manifest_row_reconciliation(read_table(spark, tables_dir, "load_manifest"), _messages(spark, tables_dir))


def missing_file_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the load span with no loaded trade file."""
    return profiling.missing_file_days(read_table(spark, tables_dir, "load_manifest"), HISTORY_START, LOAD_SPAN_END)


# --- history replays ----------------------------------------------------------


def daily_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-by-day counts a build each morning would have reported."""
    return history.daily_state_history(_messages(spark, tables_dir), HISTORY_START, HISTORY_END)


def book_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that a morning's build ever published, with the days it was in the book."""
    return book.book_history(_messages(spark, tables_dir), HISTORY_START, HISTORY_END)


def replay_audit_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log one build every morning would have written from an empty log."""
    return history.replay_audit_runs(_messages(spark, tables_dir), HISTORY_START, HISTORY_END)


def rejection_ratio_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds whose new rejections exceed five percent of the valid trades at that build."""
    return history.rejection_ratio_alert(read_table(spark, tables_dir, "rejection_log"), _messages(spark, tables_dir))
