"""The daily run over several days: nothing loaded is lost, and failures are loud.  All messages are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from tradesift.plans import build, ingest
from tradesift.sources.store import TableStore

NOW, AS_OF = "2026-12-01 07:00:00", "2026-12-01"


def _line(trade_id: str, **changes) -> str:
    message = {
        "trade_id": trade_id, "version": 1, "trade_date": "2026-11-01", "maturity_date": "2030-01-01", "counterparty": "Test Bank",
        "instrument_type": "BOND", "notional": 100.0, "currency": "USD", "price": 1.5, "status": "NEW", "source_system": "TEST",
        "event_timestamp": "2026-11-30T10:00:00Z",
    }
    return json.dumps(message | changes)


@pytest.fixture
def run(spark, tmp_path):
    def once(files: dict[str, list[str]], now: str = NOW):
        store = TableStore(spark, str(tmp_path / "store"), schemas=build.STORE_SCHEMAS)
        at = dt.datetime(2026, 12, 1, 6)
        listing = spark.createDataFrame([(n, n, 1, at) for n in files], "file_name string, file_path string, size_bytes long, modified_at timestamp_ntz")
        rows = [(n, k, x) for n, own in files.items() for k, x in enumerate(own, 1)]
        error, lines = None, spark.createDataFrame(rows, "file_name string, line_no long, line_text string")
        try:
            build.daily_run(store, listing, lines, now, AS_OF)
        except build.DailyRunFailed as failed:
            error = failed
        return {r.trade_id for r in store.read(build.CURRENT_TABLE).collect()}, error, store

    return once


def test_later_runs_keep_what_earlier_ones_loaded(run):
    first = {"trades_20261130T100000000001.jsonl": [_line("T1"), _line("T2")]}
    assert run(first)[0] == {"T1", "T2"}
    assert run(first)[0] == {"T1", "T2"}
    trades, _, store = run(first | {"trades_20261130T110000000001.jsonl": [_line("T3")]})
    assert trades == {"T1", "T2", "T3"}
    assert store.read(build.REPORT_TABLE).where("step = 'load'").count() == 3


def test_a_value_that_does_not_convert_is_reported_once_and_the_rest_is_built(run):
    files = {"trades_20261130T100000000001.jsonl": [_line("T1"), _line("T2", notional="abc")]}
    trades, error, _ = run(files)
    assert trades == {"T1", "T2"} and "notional" in str(error)
    trades, error, _ = run(files)
    assert trades == {"T1", "T2"} and [step for step, *_ in error.steps] == ["checks"]  # the missing notional stays


def test_a_stop_between_loading_and_building_loses_nothing(run, monkeypatch):
    files = {"trades_20261130T100000000001.jsonl": [_line("T1")]}

    def stopped(store):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(build, "stage_new_messages", stopped)
        run(files)
    trades, error, store = run(files | {"trades_20261130T110000000001.jsonl": [_line("T2")]}, "2026-12-02 07:00:00")
    assert trades == {"T1", "T2"} and error is None
    arrived = {r.trade_id: str(r.loaded_at) for r in store.read(build.MESSAGE_TABLE).collect()}
    assert arrived == {"T1": NOW, "T2": "2026-12-02 07:00:00"}


def test_a_build_leaves_views_with_one_row_for_each_message(run, spark):
    run({"trades_20261130T100000000001.jsonl": [_line("T1"), _line("T1"), _line("T1", version=2)]})
    assert spark.table("stg_trades").count() == spark.table("int_trade_classification").count() == 3
    found = spark.table("int_trade_classification").groupBy("version", "disposition").count().collect()
    assert sorted(map(tuple, found)) == [(1, "REJECTED_LOWER_VERSION", 2), (2, "VALID_CURRENT", 1)]


def test_each_loaded_batch_is_typed_once(run):
    files = {}
    for k in range(3):
        files[f"trades_20261130T10000000000{k}.jsonl"] = [_line(f"T{k}")]
        _, _, store = run(files)
    assert store.read(build.MESSAGE_TABLE).count() == 3
    assert store.unprocessed(ingest.RAW_TABLE, build.MESSAGE_TABLE) == (None, "")


def test_a_quarantined_file_is_reported_after_the_others_are_built(run):
    trades, error, _ = run({"trades_20261130T100000000001.jsonl": [_line("T1")], "trades_20261130T110000000001.jsonl": ["{broken"]})
    assert trades == {"T1"} and "trades_20261130T110000000001.jsonl" in str(error)


def test_messages_are_compared_again_only_after_new_ones_arrived(run, monkeypatch):
    compared = []
    place = build.place_messages
    monkeypatch.setattr(build, "place_messages", lambda messages: compared.append(messages) or place(messages))
    first = {"trades_20261130T100000000001.jsonl": [_line("T1"), _line("T2")]}
    assert run(first)[0] == run(first, "2026-12-02 07:00:00")[0] == {"T1", "T2"}
    assert len(compared) == 1
    trades, _, store = run(first | {"trades_20261130T110000000001.jsonl": [_line("T1", version=2, notional=-1.0)]})
    assert trades == {"T2"} and len(compared) == 2
    assert sorted(r.rejection_reason for r in store.read(build.AUDIT_TABLE).collect()) == ["REJECTED_INVALID_NOTIONAL", "REJECTED_LOWER_VERSION"]
