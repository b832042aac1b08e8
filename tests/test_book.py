"""The book's past against the rules read plainly on single mornings, and comparisons along versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from tests.reading import COLUMNS, dispositions
from tradesift import jobs
from tradesift.operators import amendments, audit, book
from tradesift.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_morning_has_the_book_that_its_build_published(spark, data_root, folder):
    messages = spark.read.parquet(f"{data_root}/{folder}/trade_messages.parquet").select(*COLUMNS)
    rows = [tuple(r) for r in messages.collect()]
    history = jobs.book_history(spark, f"{data_root}/{folder}").cache()
    for day in ("2026-07-01", "2026-07-02", "2026-08-20", "2026-11-30", "2027-01-01"):
        seen = [r for r in rows if r[-1] < dt.datetime.fromisoformat(f"{day} 07:00:00")]
        want = [r[:-1] for r in dispositions(seen) if r[-1] == "VALID_CURRENT"]
        got = book.book_on(history, day).drop("valid_from", "valid_to").collect()
        assert normalise(got) == normalise(want), day
    assert history.where("valid_to <= valid_from").count() == 0


def test_as_many_rows_each_day_as_builds_would_have_counted(spark, data_root):
    history = jobs.book_history(spark, f"{data_root}/sf0.001").cache()
    days = jobs.daily_state_history(spark, f"{data_root}/sf0.001").select("run_date", "valid_trades")
    held = days.join(history, F.expr("valid_from <= run_date AND (valid_to IS NULL OR valid_to > run_date)")).groupBy("run_date").count()
    wrong = days.join(held, "run_date", "left").where("valid_trades <> coalesce(count, 0)")
    assert wrong.count() == 0


def _message(trade_id: str | None, version: int | None, **changes) -> tuple:
    """A made-up message that breaks no rule."""
    own = dict.fromkeys(MESSAGE_COLUMNS) | {
        "trade_id": trade_id, "version": version, "currency": "USD", "counterparty": "Test Bank", "source_file_name": "f", "loaded_at": dt.datetime(2026, 7, 1, 6)
    } | changes
    return tuple(own[c] for c in MESSAGE_COLUMNS)


def test_one_busy_trade_is_compared_in_several_ranges(spark):
    rows = [_message("T", 2 * k, counterparty=f"bank {k // 2}") for k in range(400)] + [_message("U", 7), _message(None, 1), _message("T", None)]
    changes = amendments.amendment_changes(spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(6)).collect()
    got = sorted((r.version, r.previous_version, r.field, r.old_value, r.new_value) for r in changes)
    assert got == [(4 * k, 4 * k - 2, "counterparty", f"bank {k - 1}", f"bank {k}") for k in range(1, 200)]


def test_trades_lost_to_invalid_amendments_by_hand(spark):
    bad = {"currency": "XXX"}
    rows = [
        _message("lost", 1), _message("lost", 4), _message("lost", 9, **bad),
        _message("never sound", 1, **bad), _message("never sound", 2, **bad),
        _message("fine again", 1), _message("fine again", 2, **bad), _message("fine again", 3),
        _message("kept by a missing version", 1), _message("kept by a missing version", 2, **bad), _message("kept by a missing version", None),
        _message("only missing versions", None, **bad),
    ]
    lost = amendments.lost_to_invalid_amendments(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert [(r.trade_id, r.version, r.rejection_reason, r.last_sound_version) for r in lost] == [("lost", 9, "REJECTED_INVALID_CURRENCY", 4)]


def test_only_lower_versions_are_blamed_on_redelivery(spark):
    copies = spark.createDataFrame([("b", "a"), ("c", "a"), ("blank", "empty")], "file_name string, original string")
    weighted = spark.createDataFrame(
        [("b", "REJECTED_LOWER_VERSION", 2), ("b", "REJECTED_INVALID_DATES", 1), ("b", "VALID_CURRENT", 4), ("c", "VALID_CURRENT", 1), ("a", "VALID_CURRENT", 9)],
        "source_file_name string, disposition string, n long",
    )
    got = sorted(map(tuple, audit.redelivery_impact(copies, weighted).collect()))
    assert got == [("b", "a", 7, 3, 2), ("blank", "empty", 0, 0, 0), ("c", "a", 1, 0, 0)]


def test_redelivery_job_covers_every_loaded_copy(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.file_name: r for r in jobs.stale_file_redelivery_impact(spark, d).collect()}
    broken = {r.file_name for r in jobs.file_quarantine(spark, d).collect()}
    assert set(got) == {r.file_name for r in jobs.redelivered_files(spark, d).collect()} - broken
    assert all(r.caused_by_redelivery <= r.rejected <= r.messages for r in got.values())
