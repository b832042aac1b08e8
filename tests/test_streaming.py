"""Streams across stops and restarts: each file loads once, replayed micro-batches write nothing twice."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tradesift.plans import ingest
from tradesift.plans.build import CURRENT_TABLE
from tradesift.operators.marts import valid_trades
from tradesift.schema import MESSAGE_SCHEMA, VALID_COLUMNS
from tradesift.sources.store import TableStore
from tradesift.streaming import ingest as stream_ingest
from tradesift.streaming import merge as stream_merge

# Made-up inbox lines: two good files, one with a broken line, one note that is never picked up.
FILES = {
    "trades_a.jsonl": ['{"trade_id":"A","version":1}', "", '{"trade_id":"B","version":1}'],
    "trades_b.jsonl": ['{"trade_id":"C","version":2}'],
    "trades_c.jsonl": ['{"trade_id":"D","version":1}', '{"trade_id": oops}'],
    "notes.txt": ["not json"],
}


def _deliver(spark, folder, names):
    rows = [(n, i + 1, t) for n in names for i, t in enumerate(FILES[n])]
    spark.createDataFrame(rows, stream_ingest.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_stream_loads_each_file_once_across_restarts(spark, tmp_path):
    source, ckpt = str(tmp_path / "inbox"), str(tmp_path / "ckpt")
    store = TableStore(spark, str(tmp_path / "store"), schemas=ingest.STORE_SCHEMAS)
    _deliver(spark, source, ["trades_a.jsonl"])
    stream_ingest.stream_ingest(spark, source, store, ckpt)
    assert store.read(ingest.RAW_TABLE).count() == 2
    # Restart with more files, including the same file delivered again.
    _deliver(spark, source, ["trades_b.jsonl", "trades_c.jsonl", "notes.txt"])
    _deliver(spark, source, ["trades_a.jsonl"])
    restarted = TableStore(spark, str(tmp_path / "store"), schemas=ingest.STORE_SCHEMAS)
    stream_ingest.stream_ingest(spark, source, restarted, ckpt)
    raw = restarted.read(ingest.RAW_TABLE)
    got = sorted((r.source_file_name, r.line_no) for r in raw.collect())
    assert got == [("trades_a.jsonl", 1), ("trades_a.jsonl", 3), ("trades_b.jsonl", 1)]
    verdicts = {r.file_name: r.status for r in restarted.read(ingest.MANIFEST_TABLE).collect()}
    assert verdicts == {"trades_a.jsonl": "LOADED", "trades_b.jsonl": "LOADED", "trades_c.jsonl": "QUARANTINED"}


def test_a_new_checkpoint_loads_new_files_and_repeats_none(spark, tmp_path):
    source, store = str(tmp_path / "inbox"), TableStore(spark, str(tmp_path / "store"), schemas=ingest.STORE_SCHEMAS)
    _deliver(spark, source, ["trades_a.jsonl"])
    stream_ingest.stream_ingest(spark, source, store, str(tmp_path / "first"))
    _deliver(spark, source, ["trades_b.jsonl"])
    stream_ingest.stream_ingest(spark, source, store, str(tmp_path / "second"))
    assert sorted(r.source_file_name for r in store.read(ingest.RAW_TABLE).collect()) == ["trades_a.jsonl"] * 2 + ["trades_b.jsonl"]


def test_replayed_merge_batch_writes_nothing_twice(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), schemas=stream_merge.SCHEMAS)
    t = dt.datetime(2024, 3, 10, 6)
    rows = [
        ("A", 1, dt.date(2024, 3, 8), dt.date(2025, 1, 1), "CP", "BOND", Decimal("100.00"), "USD", None, "NEW", "S", t, "f1", t),
        ("A", 2, dt.date(2024, 3, 8), dt.date(2025, 1, 1), "CP", "BOND", Decimal("100.00"), "USD", None, "AMENDED", "S", t, "f1", t),
    ]
    batch = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    stream_merge.merge_batch(store, batch, 0, "2024-04-01")
    written = store._log()
    stream_merge.merge_batch(store, batch, 0, "2024-04-01")
    assert store._log() == written
    assert store.read(stream_merge.STATE_TABLE).count() == 1
    current = store.read(CURRENT_TABLE).collect()
    assert [(r.trade_id, r.version) for r in current] == [("A", 2)]
    later = spark.createDataFrame([rows[0][:6] + (Decimal("-1.00"),) + rows[0][7:]], MESSAGE_SCHEMA)
    stream_merge.merge_batch(store, later.withColumn("version", F.lit(3).cast("long")), 1, "2024-04-01")
    # The newest version is invalid, so the trade leaves the table: no fallback to version 2.
    assert store.read(CURRENT_TABLE).count() == 0


def _messages(seed: int, n: int) -> list[tuple]:
    """Made-up messages of few trades: late versions, ties, missing values and invalid amounts."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        t = dt.datetime(2024, 3, rng.randint(1, 9), rng.randint(0, 2))
        maturity = rng.choice([None, dt.date(2024, 3, 5), dt.date(2025, 1, 1)])
        amount = rng.choice([None, Decimal("-1.00"), Decimal("5.00"), Decimal("7.00")])
        rows.append(
            (rng.choice(["A", "B", "C", "D", "E", None]), rng.choice([None, 1, 2, 3]), dt.date(2024, 3, 1), maturity, "CP", "BOND")
            + (amount, rng.choice(["USD", "EUR", "usd", None]), None, "NEW", "S", rng.choice([t, None]), rng.choice(["f1", "f2"]), t)
        )
    return rows + rows[:3]


def test_merged_batches_end_where_a_rebuild_does(spark, tmp_path):
    compared = [c for c in VALID_COLUMNS if c != "processed_at"]
    for seed in range(3):
        store, rows = TableStore(spark, str(tmp_path / f"store{seed}"), schemas=stream_merge.SCHEMAS), _messages(seed, 40)
        for i in range(3):
            batch = spark.createDataFrame(rows[i::3], MESSAGE_SCHEMA)
            stream_merge.merge_batch(store, batch, i, "2024-04-01", buckets=4)
        whole = valid_trades(spark.createDataFrame(rows, MESSAGE_SCHEMA), "2024-04-01", "2024-04-01")
        merged = store.read(CURRENT_TABLE).select(*compared).collect()
        assert sorted(map(str, merged)) == sorted(map(str, whole.select(*compared).collect()))


def test_a_merge_leaves_other_buckets_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), schemas=stream_merge.SCHEMAS)
    t, later = dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 11)
    rows = [(f"T{i}", 1, None, None, "CP", "BOND", Decimal("5.00"), "USD", None, "NEW", "S", t, "f1", t) for i in range(30)]
    stream_merge.merge_batch(store, spark.createDataFrame(rows, MESSAGE_SCHEMA), 0, "2024-04-01", now=t)
    files = set(store.read(CURRENT_TABLE).inputFiles())
    amended = spark.createDataFrame([("T7", 2, *rows[7][2:])], MESSAGE_SCHEMA)
    stream_merge.merge_batch(store, amended, 1, "2024-04-01", now=later)
    batch = store._entries(CURRENT_TABLE)[-1]
    assert len(batch.buckets) == 1
    assert [r for r in store.read(CURRENT_TABLE).select("trade_id", "version").where("version = 2").collect()] == [("T7", 2)]
    times = {r.trade_id: r.processed_at for r in store.read(CURRENT_TABLE).collect()}
    assert times == {f"T{i}": later if i == 7 else t for i in range(30)}
    new = {f for f in store.read(CURRENT_TABLE).inputFiles() if f not in files}
    assert len(new) == 1


def test_a_merge_shuffles_the_earlier_states_once(spark, tmp_path, monkeypatch):
    shuffles, write = {}, TableStore.write_batch

    def noted(store, table, df, *args, **kwargs):
        shuffles[table] = df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        return write(store, table, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write_batch", noted)
    store = TableStore(spark, str(tmp_path / "store"), schemas=stream_merge.SCHEMAS)
    for i in range(2):
        stream_merge.merge_batch(store, spark.createDataFrame(_messages(i, 40), MESSAGE_SCHEMA), i, "2024-04-01", buckets=4)
    # What arrived is shuffled to be reduced to states, then once more with the earlier states.
    assert shuffles == {stream_merge.STATE_TABLE: 2, CURRENT_TABLE: 0}
