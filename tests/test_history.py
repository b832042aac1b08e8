"""History replays against a loop that runs every build."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tests.compare import normalise
from tests.reading import COLUMNS, dispositions
from tradesift import jobs
from tradesift.operators import history
from tradesift.schema import MESSAGE_SCHEMA


def brute_force_replay(tables_dir: str, first: dt.date, last: dt.date) -> list[tuple]:
    """Classify what has arrived by each morning, and log the rejections whose key is new."""
    source = f"read_parquet('{tables_dir}/trade_messages.parquet')"
    messages = duckdb.sql(f"SELECT {', '.join(COLUMNS)} FROM {source}").fetchall()
    loaded, key = COLUMNS.index("loaded_at"), [COLUMNS.index(c) for c in ("trade_id", "version", "source_file_name")]
    log, logged, day = [], set(), first
    while day <= last:
        run = dt.datetime.combine(day, dt.time(7))
        known = set(logged)
        for *message, disposition in dispositions([m for m in messages if m[loaded] is not None and m[loaded] < run]):
            own = tuple(message[k] for k in key)
            if disposition.startswith("REJECTED") and own not in known:
                log.append((*message, disposition, run))
                if None not in own:
                    logged.add(own)
        day += dt.timedelta(days=1)
    return log


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_audit_runs_matches_build_loop(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = jobs.replay_audit_runs(spark, tables_dir).collect()
    expected = brute_force_replay(tables_dir, dt.date(2026, 7, 1), dt.date(2027, 1, 1))
    assert normalise(got) == normalise(expected)


def test_replay_moves_only_messages_that_some_build_rejects(spark, monkeypatch):
    """Made-up trades: every fourth one is amended, so its first version is rejected from then on."""
    written, write = {}, history.materialize

    def noted(df, purpose):
        shuffles = df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        written[purpose] = (shuffles, write(df, purpose))
        return written[purpose][1]

    monkeypatch.setattr(history, "materialize", noted)
    values = {c: "NULL" for c in COLUMNS} | {"trade_id": "concat('T', id % 75)", "version": "1 + id div 75", "notional": "5", "currency": "'USD'"}
    values |= {"source_file_name": "concat('f', id div 75)", "loaded_at": "timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(cast(id div 75 AS int))"}
    rows = spark.range(94).selectExpr(*[f"CAST({v} AS {MESSAGE_SCHEMA[c].dataType.simpleString()}) AS {c}" for c, v in values.items()])
    logged = history.replay_audit_runs(rows, "2026-01-01", "2026-01-05").collect()
    assert len(logged) == 19 and {str(r.rejected_at) for r in logged} == {"2026-01-02 07:00:00"}
    assert written["visible_messages"][0] == 1  # to find exact copies, not to look up arrival times
    assert written["timeline"][1].count() == 19
