"""Report boundaries: empty tables, the spike alert's window edge and threshold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tradesift.operators import reports
from tradesift.schema import AUDIT_SCHEMA, VALID_SCHEMA

NOW = dt.datetime(2026, 12, 31, 7, 30)


def _audit(spark, times):
    rows = [
        ("T", 1, None, None, None, None, None, None, None, None, None, None, "f", NOW, "REJECTED_INVALID_NOTIONAL", t)
        for t in times
    ]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def test_empty_tables_give_zeros(spark):
    current = spark.createDataFrame([], VALID_SCHEMA)
    audit = spark.createDataFrame([], AUDIT_SCHEMA)
    k = reports.status_kpis(current, audit).first()
    assert (k.active_trades, k.expired_trades, k.rejected_messages, k.total, k.total_notional) == (0, 0, 0, 0, Decimal("0.00"))
    shares = {r.status: (r["count"], r.pct) for r in reports.status_shares(current, audit).collect()}
    assert shares == {"Active": (0, 0.0), "Expired": (0, 0.0), "Rejected": (0, 0.0)}
    labels = reports.headline_labels(current, audit).first()
    assert (labels.notional_label, labels.active_legend) == ("$0", "Active (0%)")
    assert reports.active_notional_by_currency(current).count() == 0


def test_spike_alert_threshold_and_window_edge(spark):
    inside = [NOW - dt.timedelta(minutes=m) for m in range(1, 11)]
    edge = NOW - dt.timedelta(minutes=60)
    assert reports.rejection_spike_alert(_audit(spark, inside + [edge]), NOW).count() == 0
    later = NOW + dt.timedelta(minutes=5)
    alert = reports.rejection_spike_alert(_audit(spark, inside + [edge, later]), NOW).collect()
    assert [r.n for r in alert] == [11]
