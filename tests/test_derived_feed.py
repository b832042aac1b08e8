"""Classification of a message feed derived from ``orders`` with known outcomes.

The feed is made up for the test: one message per order, with new trades,
amendments, repairs, corrections in the same and in later files, stale
re-sends, invalid dates, past maturities, bad notionals and unsupported
currencies in fixed proportions, so the disposition counts are known exactly.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tradesift.operators.classify import classify
from tradesift.operators.marts import valid_trades

EXPECTED = {
    "sf0.001": {
        "dispositions": {
            "VALID_CURRENT": 1050, "SUPERSEDED_SAME_VERSION": 75, "REJECTED_LOWER_VERSION": 285,
            "REJECTED_INVALID_NOTIONAL": 30, "REJECTED_INVALID_CURRENCY": 15, "REJECTED_INVALID_DATES": 30,
            "REJECTED_PAST_MATURITY": 15,
        },
        "active": 847, "expired": 203, "notional": Decimal("262689466.49"),
    },
    "sf0.01": {
        "dispositions": {
            "VALID_CURRENT": 10500, "SUPERSEDED_SAME_VERSION": 750, "REJECTED_LOWER_VERSION": 2850,
            "REJECTED_INVALID_NOTIONAL": 300, "REJECTED_INVALID_CURRENCY": 150, "REJECTED_INVALID_DATES": 300,
            "REJECTED_PAST_MATURITY": 150,
        },
        "active": 8530, "expired": 1970, "notional": Decimal("2635579296.68"),
    },
}


def _pick(items: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in items]), (index + 1).cast("int"))


def derived_feed(orders):
    k = F.col("o_orderkey")
    s = k % 100
    b = F.floor(k / 100)
    trade_num = (
        F.when(s < 70, k).when(s <= 83, k - 70).when(s == 84, k + 15).when(s <= 89, k - 73)
        .when(s <= 92, k - 90).when(s == 97, k - 77).otherwise(k)
    )
    version = F.when(s.between(70, 86) | (s == 97), F.lit(2)).otherwise(F.lit(1)).cast("long")
    lag = F.when(s.between(70, 84) | (s == 97), 1).when(s.between(85, 86) | s.between(90, 91), 2).otherwise(0)
    day = (b % 3 + lag).cast("int")
    load_date = F.date_add(F.lit("2024-01-01").cast("date"), day)
    trade_date = F.when(s == 95, F.date_sub(load_date, 10)).otherwise(F.date_sub(load_date, (k % 6).cast("int")))
    maturity = (
        F.when(s.between(93, 94), F.date_sub(trade_date, (1 + k % 90).cast("int")))
        .when(s == 95, F.date_add(trade_date, 7))
        .otherwise(F.date_add(trade_date, (30 + (k * 37) % 1796).cast("int")))
    )
    amount = F.col("o_totalprice").cast("decimal(38,2)")
    notional = F.when(s == 96, -amount).when(s == 97, F.lit(0).cast("decimal(38,2)")).otherwise(amount)
    currency = F.when(s >= 98, _pick(["CNY", "BRL", "ZAR", "MXN"], b % 4)).otherwise(
        _pick(["USD", "EUR", "GBP", "JPY", "INR", "AUD", "CHF"], k % 7)
    )
    day_start = F.to_timestamp_ntz(F.date_format(load_date, "yyyy-MM-dd"))
    return orders.select(
        F.concat(F.lit("T"), trade_num.cast("string")).alias("trade_id"),
        version.alias("version"),
        trade_date.alias("trade_date"),
        maturity.alias("maturity_date"),
        F.concat(F.lit("CP-"), F.col("o_custkey").cast("string")).alias("counterparty"),
        _pick(["FX_FORWARD", "IRS", "BOND", "EQUITY_SWAP", "CDS"], k % 5).alias("instrument_type"),
        notional.cast("decimal(38,2)").alias("notional"),
        currency.alias("currency"),
        ((k % 1496 + 5).cast("decimal(38,0)") * F.lit(Decimal("0.1"))).cast("decimal(38,6)").alias("price"),
        F.when(version == 1, F.lit("NEW")).otherwise(F.lit("AMENDED")).alias("status"),
        F.concat(F.lit("SYS_"), (k % 4).cast("string")).alias("source_system"),
        F.timestamp_add("SECOND", (F.lit(5 * 3600) + s).cast("int"), day_start).alias("event_timestamp"),
        F.concat(F.lit("trades_d"), day.cast("string"), F.lit("_p"), (b % 2).cast("string"), F.lit(".jsonl")).alias("source_file_name"),
        F.timestamp_add("HOUR", F.lit(6), day_start).alias("loaded_at"),
    )


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_derived_feed_outcomes(spark, data_root, folder):
    feed = derived_feed(spark.read.parquet(f"{data_root}/{folder}/orders.parquet")).cache()
    want = EXPECTED[folder]
    got = {r.disposition: r["count"] for r in classify(feed).groupBy("disposition").count().collect()}
    assert got == want["dispositions"]
    valid = valid_trades(feed, "2025-01-01 07:00:00", "2025-01-01")
    status = {r.trade_status: r["count"] for r in valid.groupBy("trade_status").count().collect()}
    assert (status.get("ACTIVE"), status.get("EXPIRED")) == (want["active"], want["expired"])
    assert valid.agg(F.sum("notional")).first()[0] == want["notional"]


def test_gate_opens_on_a_clean_build_and_sweeps(spark, data_root, tmp_path):
    from tradesift.operators.classify import classify_groups, message_groups
    from tradesift.plans.build import AUDIT_TABLE, CURRENT_TABLE, build_marts, gated_expiry
    from tradesift.schema import AUDIT_SCHEMA, VALID_SCHEMA
    from tradesift.sources.store import TableStore

    feed = derived_feed(spark.read.parquet(f"{data_root}/sf0.001/orders.parquet")).cache()
    store = TableStore(spark, str(tmp_path / "store"), schemas={AUDIT_TABLE: AUDIT_SCHEMA, CURRENT_TABLE: VALID_SCHEMA})
    build_marts(store, feed, "2024-01-06 07:00:00", "2024-01-06")
    before = store.read(CURRENT_TABLE)
    due = before.where((F.col("maturity_date") < F.lit("2026-01-01").cast("date")) & (F.col("trade_status") != "EXPIRED")).count()
    assert due > 0
    outcome = gated_expiry(store, feed, classify_groups(message_groups(feed)), "2026-01-01")
    assert outcome.failed == []
    swept = outcome.current
    assert swept.count() == before.count()
    assert swept.where(F.col("trade_status") == "EXPIRED").count() == before.where(F.col("trade_status") == "EXPIRED").count() + due
    assert outcome.raise_if_failed() is outcome
