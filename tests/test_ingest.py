"""Loading the inbox: once per file, whole-file quarantine, loud failure after the rest has loaded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradesift.plans import ingest
from tradesift.sources import inbox
from tradesift.sources.store import TableStore

NOW = "2027-01-01 07:00:00"


@pytest.fixture
def tables(spark, data_root):
    d = f"{data_root}/sf0.01"
    return tuple(spark.read.parquet(f"{d}/{t}.parquet") for t in ("inbox_files", "feed_lines", "load_manifest"))


def _store(spark, root, manifest):
    return TableStore(spark, root, bases={ingest.MANIFEST_TABLE: manifest}, schemas=ingest.STORE_SCHEMAS)


def test_second_load_is_a_no_op(spark, tables, tmp_path):
    listing, lines, manifest = tables
    store = _store(spark, str(tmp_path / "store"), manifest)
    first = ingest.load_inbox(store, listing, lines, NOW)
    expected_files = {r.file_name for r in inbox.pending_inbox_files(listing, manifest).collect()}
    assert {r.file_name for r in first.report.collect()} == expected_files
    raw_before = store.read(ingest.RAW_TABLE).count()
    second = ingest.load_inbox(store, listing, lines, "2027-01-02 07:00:00")
    assert second.report.count() == 0 and second.quarantined == []
    assert store.read(ingest.RAW_TABLE).count() == raw_before
    # A restarted process sees the same committed state.
    assert _store(spark, str(tmp_path / "store"), manifest).read(ingest.RAW_TABLE).count() == raw_before


def test_quarantine_fails_loudly_after_the_rest_loads(spark, tables, tmp_path):
    listing, lines, manifest = tables
    store = _store(spark, str(tmp_path / "store"), manifest)
    result = ingest.load_inbox(store, listing, lines, NOW)
    quarantined = {r.file_name for r in result.report.where(F.col("status") == "QUARANTINED").collect()}
    assert quarantined and set(result.quarantined) == quarantined
    loaded = {r.source_file_name for r in store.read(ingest.RAW_TABLE).select("source_file_name").distinct().collect()}
    assert loaded and not (loaded & quarantined)
    with pytest.raises(ingest.QuarantineError) as err:
        result.raise_for_quarantine()
    assert all(name in str(err.value) for name in quarantined)


def test_uncommitted_batches_stay_invisible(spark, tables, tmp_path):
    listing, lines, manifest = tables
    store = _store(spark, str(tmp_path / "store"), manifest)
    _, good = inbox.loadable_files(listing, lines, manifest)
    store.write_batch(ingest.RAW_TABLE, inbox.raw_rows(good, lines, NOW))
    assert store.read(ingest.RAW_TABLE).count() == 0
    ingest.load_inbox(store, listing, lines, NOW)
    assert store.read(ingest.RAW_TABLE).count() == inbox.load_raw_messages(listing, lines, manifest, NOW).count()


def test_absent_named_file_fails_before_writing(spark, tables, tmp_path):
    listing, lines, manifest = tables
    store = _store(spark, str(tmp_path / "store"), manifest)
    with pytest.raises(FileNotFoundError):
        ingest.load_named_file(store, listing, lines, "nope.jsonl", NOW)
    assert not store.has_commits(ingest.MANIFEST_TABLE)


def test_a_broken_named_file_fails_under_every_action(spark, tables, tmp_path):
    listing, lines, manifest = tables
    broken = inbox.file_quarantine(listing, lines).first().file_name
    result = ingest.load_named_file(_store(spark, str(tmp_path / "store"), manifest), listing, lines, broken, NOW)
    failed = ingest.failed_load(spark, result.quarantined)
    assert failed.columns == ingest.RAW_SCHEMA.fieldNames()
    for act in (failed.count, failed.select("source_file_name").collect, failed.collect):
        with pytest.raises(Exception, match=broken):
            act()
