"""Times are wall-clock times: hours that a session's time zone skips stay as they are."""

from __future__ import annotations

import datetime as dt

import pytest

from tradesift.operators.profiling import arrival_lag_quantiles
from tradesift.operators.reports import hourly_rejection_counts
from tradesift.sources.inbox import late_inbox_files


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hourly_counts_in_a_skipped_hour(new_york):
    # Clocks in New York went from 02:00 to 03:00 on this day.
    rows = [(dt.datetime(2026, 3, 8, 2, 30), "A"), (dt.datetime(2026, 3, 8, 3, 5), "A"), (None, "A")]
    audit = new_york.createDataFrame(rows, "rejected_at timestamp_ntz, rejection_reason string")
    found = {r.hour_start: r.rejections for r in hourly_rejection_counts(audit).collect()}
    assert found == {dt.datetime(2026, 3, 8, 2): 1, dt.datetime(2026, 3, 8, 3): 1, None: 1}


def test_late_files_named_in_a_skipped_hour(new_york):
    modified = dt.datetime(2026, 3, 9, 3, 0)
    names = ["trades_20260308T023000000001.jsonl", "trades_20261308T023000000001.jsonl", "other.jsonl"]
    inbox = new_york.createDataFrame([(n, modified) for n in names], "file_name string, modified_at timestamp_ntz")
    found = late_inbox_files(inbox).collect()
    assert [(r.file_name, r.named_at, r.hours_late) for r in found] == [(names[0], dt.datetime(2026, 3, 8, 2, 30), 24)]


@pytest.mark.parametrize("sent, arrived", [((2026, 3, 8, 1, 30), (2026, 3, 8, 3, 30)), ((2026, 3, 8, 2, 30), (2026, 3, 8, 4, 30)), ((2026, 11, 1, 0, 30), (2026, 11, 1, 2, 30))])
def test_arrival_lag_across_a_clock_change(new_york, sent, arrived):
    rows = [("A", dt.datetime(*sent), dt.datetime(*arrived))]
    found = arrival_lag_quantiles(new_york.createDataFrame(rows, "source_system string, event_timestamp timestamp_ntz, loaded_at timestamp_ntz")).first()
    assert (found.messages, found.p50, found.p99) == (1, 7200.0, 7200.0)
