"""Approximate profiles against exact answers within their stated tolerances."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.compare import duck_rows
from tradesift import jobs
from tradesift.operators import profiling


def _rank_ok(values: list, v, q: float) -> bool:
    """``v`` is a value of the group whose rank is within 1% of the group size from q * n."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_notional_quantiles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = jobs.notional_quantiles_by_currency(spark, d).collect()
    _, rows = duck_rows("SELECT currency, notional FROM trade_messages WHERE notional > 0", d)
    groups: dict = {}
    for cur, amount in rows:
        groups.setdefault(cur, []).append(amount)
    assert {r.currency for r in got} == set(groups)
    for r in got:
        vals = groups[r.currency]
        assert r.messages == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p99, 0.99)


def test_quantiles_of_very_large_notionals_are_exact(spark):
    large = Decimal("123456789012345678901.23")
    rows = [(None, large)] * 3 + [("EUR", large + 1)] * 60 + [("EUR", Decimal("0.10"))] * 40 + [("USD", None), ("USD", Decimal(-5))]
    messages = spark.createDataFrame(rows, "currency string, notional decimal(38,2)")
    found = {tuple(r) for r in profiling.notional_quantiles_by_currency(messages).collect()}
    assert found == {(None, 3, large, large), ("EUR", 100, large + 1, large + 1)}
    assert profiling.notional_quantiles_by_currency(messages.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrival_lag_quantiles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = jobs.arrival_lag_quantiles(spark, d).collect()
    _, rows = duck_rows(
        "SELECT source_system, epoch_us(loaded_at - event_timestamp) / 1e6 FROM trade_messages "
        "WHERE loaded_at IS NOT NULL AND event_timestamp IS NOT NULL",
        d,
    )
    groups: dict = {}
    for sys_, lag in rows:
        groups.setdefault(sys_, []).append(round(lag, 6))
    for r in got:
        vals = groups[r.source_system]
        assert r.messages == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, round(v, 6), q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_trades_per_day(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.day: r for r in jobs.approx_distinct_trades_per_day(spark, d).collect()}
    _, rows = duck_rows(
        "SELECT CAST(loaded_at AS DATE), count(*), count(DISTINCT trade_id) FROM trade_messages GROUP BY 1", d
    )
    assert set(got) == {r[0] for r in rows}
    for day, n, distinct in rows:
        assert got[day].messages == n
        assert abs(got[day].trades - distinct) <= 0.1 * distinct
