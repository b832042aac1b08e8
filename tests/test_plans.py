"""Physical plans: JVM-side expressions only, bounded top-k, no trade-wide windows, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tradesift import jobs
from tradesift.operators.classify import (
    classify,
    classify_groups,
    expand_groups,
    message_groups,
    rank_within_version,
    weighted_dispositions,
)
from tradesift.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_in_hot_paths(spark, data_root):
    d = f"{data_root}/sf0.001"
    for name in ("classify_messages", "rank_within_version", "status_kpis", "parse_feed_lines", "stage_messages_lenient", "daily_state_history"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_classification_has_no_window(spark, data_root):
    plan = _plan(jobs.classify_messages(spark, f"{data_root}/sf0.001"))
    assert "Window" not in plan


def test_top_k_reports_do_not_sort_globally(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert "TakeOrderedAndProject" in _plan(jobs.recent_rejections(spark, d))
    assert "TakeOrderedAndProject" in _plan(jobs.recent_valid_trades(spark, d))
    assert "WindowGroupLimit" in _plan(jobs.counterparty_exposure(spark, d))


def test_reports_read_only_the_columns_they_use(spark, data_root):
    plan = _plan(jobs.active_notional_by_currency(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<notional:decimal(38,2),currency:string,trade_status:string>" in plan
    assert "PushedFilters: [IsNotNull(trade_status), EqualTo(trade_status,ACTIVE), IsNotNull(currency)]" in plan


def _exchanges(df) -> int:
    """Shuffles that the plan asks for before anything has run."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture
def copied(spark, scratch_dir):
    """Made-up messages: trades with several versions, some without one, and every message three times."""
    fields = {"trade_id": "concat('T', id % 7)", "version": "nullif(id % 4, 3)", "notional": "id + 1", "currency": "'USD'", "loaded_at": "timestamp_ntz'2026-01-01 00:00:00'"}
    columns = [F.expr(fields.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA]
    spark.range(60).select(*columns).crossJoin(spark.range(3).select()).write.parquet(scratch_dir + "/copied")
    return spark.read.parquet(scratch_dir + "/copied")


def test_classification_shuffles_messages_twice_and_one_row_per_trade_twice(copied, spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _exchanges(classify_groups(message_groups(copied))) <= 4
        assert _exchanges(rank_within_version(copied, 5)) <= 7  # one of messages; the others of keys
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_groups_with_many_copies_are_repeated_like_others(copied):
    def rows(groups):
        return weighted_dispositions(classify_groups(groups, history=copied))

    want = sorted(map(str, classify(copied).select(*MESSAGE_COLUMNS, "disposition").collect()))
    for chunk in (1, 2, 3):
        got = expand_groups(message_groups(copied), rows, chunk).select(*MESSAGE_COLUMNS, "disposition")
        assert len(want) == 180 and sorted(map(str, got.collect())) == want


def test_ranks_of_copies_run_on_across_partitions(copied):
    ranks = rank_within_version(copied, 5).groupBy("trade_id", "version").agg(
        F.sort_array(F.collect_list("rn_within_version")).alias("ranks"), F.collect_set("max_version_for_trade").alias("tops")
    )
    for r in ranks.collect():
        assert r.ranks == list(range(1, len(r.ranks) + 1)) and r.tops == [2]


def test_weighted_classification_shuffles_whole_messages_once(copied, spark, monkeypatch):
    from tradesift import session
    from tradesift.operators.classify import classify_weighted

    plans = []
    write = session.materialize
    monkeypatch.setattr(session, "materialize", lambda df, purpose: plans.append(df) or write(df, purpose))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        weighted = weighted_dispositions(classify_weighted(copied))
        plan = plans[0]._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    below = [plan[k + 1] for k, line in enumerate(plan) if "Exchange hashpartitioning" in line]
    assert sum("counterparty" in line for line in below) == 1
    want = weighted_dispositions(classify_groups(message_groups(copied)))
    counts = lambda df: sorted(map(str, df.groupBy(*MESSAGE_COLUMNS, "disposition").agg(F.sum("n")).collect()))
    assert counts(weighted) == counts(want)


def test_quantiles_do_not_gather_all_amounts_of_a_currency(copied, spark):
    from tradesift.operators.profiling import notional_quantiles_by_currency

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _exchanges(notional_quantiles_by_currency(copied)) == 2  # partial results of the two aggregates
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_history_brings_messages_of_a_version_together_once(copied, spark):
    from tradesift.operators.history import daily_builds, timeline

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _exchanges(timeline(copied, daily_builds(spark, "2026-01-01", "2026-01-03"))) <= 7
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
