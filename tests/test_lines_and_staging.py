"""Line verdicts, typed staging and display labels."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradesift.functions.json_lines import judged_lines
from tradesift.functions.labels import compact_money_label, percent_legend
from tradesift.sources import inbox


def python_verdict(line: str) -> str:
    """Brute-force verdict with Python's strict JSON parser."""
    if line.strip(" \t\r") == "":
        return "BLANK"

    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        json.loads(line.strip(" \t\r\n"), object_pairs_hook=no_repeats, parse_constant=no_constants)
        return "GOOD"
    except ValueError:
        return "BAD"


# Made-up lines covering the parser traps.
ODD_LINES = [
    '{"a":1}', '{"a":1} junk', '{"a":1}{"a":2}', "[1]", '"s"', "NaN", '{"a":NaN}', "{'a':1}", '{"a":1,}',
    '{"a":1,"a":2}', "trade_id,version", '{"a":', "1", "01", "1.", ".5", "true", "null", '{"a":"\\u00e9é"}',
    "1,0],[3", "1],[2", '{"a":{"b":1,"b":2}}', "[1,2,]", '{"a":1}//c', '  {"k":1}  \r', "", "   ", "\t\r",
    '{"a":1},{"b":2}', "Infinity", '{"A":1,"a":2}', "-0", "[]", "{}", '"tab\there"',
]


def test_verdicts_match_python_parser_on_odd_lines(spark):
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(ODD_LINES)], "file_name string, line_no bigint, line_text string")
    got = {r.line_no: r.verdict for r in inbox.parse_feed_lines(df).collect()}
    assert got == {i: python_verdict(t) for i, t in enumerate(ODD_LINES)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verdicts_match_python_parser_on_feed(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/feed_lines.parquet")
    got = {(r.file_name, r.line_no): r.verdict for r in inbox.parse_feed_lines(lines).collect()}
    expected = {(r.file_name, r.line_no): python_verdict(r.line_text) for r in lines.collect()}
    assert got == expected


def _raw(spark, payloads):
    lines = spark.createDataFrame([("f", i + 1, p) for i, p in enumerate(payloads)], "file_name string, line_no bigint, line_text string")
    return judged_lines(lines).select(
        F.col("payload").alias("raw_payload"),
        F.col("file_name").alias("source_file_name"),
        F.lit("2024-01-01 06:00:00").cast("timestamp_ntz").alias("loaded_at"),
        "line_no",
    )


@pytest.mark.parametrize(
    "amount,label",
    [(999, "$999"), (1000, "$1.0K"), (999950, "$1,000.0K"), (-1500, "$-1.5K"), (2.5e9, "$2.5B")],
)
def test_compact_money_label(spark, amount, label):
    df = spark.createDataFrame([(float(amount),)], "v double")
    assert df.select(compact_money_label(F.col("v"))).first()[0] == label


def test_percent_legend_rounds_half_even(spark):
    df = spark.createDataFrame([(62.5,), (3.5,)], "p double")
    assert [r[0] for r in df.select(percent_legend("Active", F.col("p"))).collect()] == ["Active (62%)", "Active (4%)"]


def test_expand_copies_spreads_chunks_and_keeps_every_copy(spark):
    from tradesift.operators.classify import expand_copies

    df = spark.createDataFrame([("a", 5), ("b", 1), ("c", 7)], "k string, n long")
    got = sorted((r.k, r._copy) for r in expand_copies(df, "n", chunk=3).collect())
    assert got == [("a", i) for i in range(1, 6)] + [("b", 1)] + [("c", i) for i in range(1, 8)]


def test_rank_within_version_splits_large_groups(spark):
    from tradesift.operators.classify import rank_within_version
    from tradesift.schema import MESSAGE_SCHEMA

    # Made-up rows: one trade and version with many distinct messages and some repeats.
    base = dt.datetime(2024, 3, 10, 6)
    rows = []
    for i in range(60):
        ev = None if i % 17 == 0 else base + dt.timedelta(minutes=i % 23)
        rows.extend([("HOT", 1, None, None, "CP", "BOND", Decimal(i), "USD", None, "NEW", "S", ev, f"f{i % 3}", base)] * (1 + i % 3))
    rows.append(("COLD", None, None, None, "CP", "BOND", Decimal(1), "USD", None, "NEW", "S", None, "f0", base))
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = rank_within_version(df, partitions=7).collect()
    hot = [r for r in got if r.trade_id == "HOT"]
    assert sorted(r.rn_within_version for r in hot) == list(range(1, len(rows)))

    def order(r):
        return (r.event_timestamp is not None, r.event_timestamp or base, r.source_file_name, r.notional)

    # Ranks follow the recency order: NULL event time first, then newest first.
    by_rank = sorted(hot, key=lambda r: r.rn_within_version)
    keys = [order(r) for r in by_rank]
    expected = sorted(keys, key=lambda k: (k[0], -k[1].timestamp() if k[0] else 0, tuple(-ord(c) for c in k[2]), -k[3]))
    assert keys == expected
