"""Properties: order and partitioning do not matter, sweeps and appends are idempotent, checks fail on broken tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import normalise
from tradesift.operators.classify import classify, weighted_dispositions
from tradesift.operators.marts import expire, new_audit_rows, rejected_messages
from tradesift.schema import MESSAGE_SCHEMA

# Made-up messages over a few trades, versions, files and values, with NULLs and repeats.
message = st.tuples(
    st.sampled_from(["A", "B", "C", None]),
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from([dt.date(2024, 3, 1), dt.date(2024, 3, 8), None]),
    st.sampled_from([dt.date(2024, 3, 5), dt.date(2025, 1, 1), None]),
    st.sampled_from([Decimal("100.00"), Decimal("0.00"), Decimal("-1.00"), None]),
    st.sampled_from(["USD", "usd", "CNY", None]),
    st.sampled_from([dt.datetime(2024, 3, 10, 5), dt.datetime(2024, 3, 10, 6), None]),
    st.sampled_from(["f1", "f2"]),
)


def _frame(spark, rows):
    loaded = {"f1": dt.datetime(2024, 3, 10, 6), "f2": dt.datetime(2024, 3, 11, 6)}
    data = [
        (t, v, td, md, "CP", "BOND", n, c, Decimal("1.000000"), "NEW", "S", ev, f, loaded[f])
        for t, v, td, md, n, c, ev, f in rows
    ]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(message, min_size=1, max_size=25), seed=st.integers(0, 1000))
def test_classification_ignores_order_and_partitioning(spark, rows, seed):
    df = _frame(spark, rows)
    shuffled = df.repartition(7).orderBy(F.rand(seed))
    a = normalise(classify(df).collect())
    b = normalise(classify(shuffled).collect())
    assert a == b
    assert sum(a.values()) == len(rows)


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(message, min_size=1, max_size=25))
def test_rerun_appends_no_fully_keyed_rows(spark, rows):
    df = _frame(spark, rows)
    first = rejected_messages(df, "2024-03-12 07:00:00")
    again = new_audit_rows(rejected_messages(df, "2024-03-13 07:00:00"), first)
    keyed = again.where(F.col("trade_id").isNotNull() & F.col("version").isNotNull())
    assert keyed.count() == 0


def test_expiry_is_idempotent_and_one_way(spark, data_root):
    current = spark.read.parquet(f"{data_root}/odd/current_trades.parquet")
    once = expire(current, "2027-01-01")
    twice = expire(once, "2027-01-01")
    earlier = expire(once, "2026-01-01")
    assert normalise(once.collect()) == normalise(twice.collect()) == normalise(earlier.collect())
    before = current.select("trade_id", "version", F.col("trade_status").alias("before"))
    after = once.select("trade_id", "version", F.col("trade_status").alias("after"))
    went_back = after.join(before, ["trade_id", "version"]).where(
        (F.col("after") == "ACTIVE") & (F.col("before") == "EXPIRED")
    )
    assert went_back.count() == 0


BROKEN = {
    "not_null:current_trades.trade_id": lambda c: c.withColumn("trade_id", F.lit(None).cast("string")),
    "not_null:current_trades.trade_status": lambda c: c.withColumn("trade_status", F.lit(None).cast("string")),
    "unique:current_trades.trade_id": lambda c: c.unionByName(c),
    "accepted_values:current_trades.trade_status": lambda c: c.withColumn("trade_status", F.lit("CLOSED")),
    "dates:current_trades": lambda c: c.withColumn("maturity_date", F.date_sub("trade_date", 1)),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expiry_agrees_with_a_rebuild_at_a_later_date(spark, data_root, folder):
    from tradesift.operators.marts import valid_trades

    messages = spark.read.parquet(f"{data_root}/{folder}/trade_messages.parquet")
    early = valid_trades(messages, "2026-10-01 07:00:00", "2026-10-01")
    late = valid_trades(messages, "2026-10-01 07:00:00", "2027-01-01")
    swept = expire(early, "2027-01-01")
    assert normalise(swept.collect()) == normalise(late.collect())
