"""Lenient staging and the uncastable-value list against a brute-force reading of every payload."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tradesift import jobs
from tradesift.schema import PAYLOAD_KEYS

TEXT = {"trade_id", "counterparty", "instrument_type", "currency", "status", "source_system"}
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?$")
LIMIT = {"notional": Decimal(10) ** 36, "price": Decimal(10) ** 32}


def convert(key, value):
    """(converts, typed value) for a present, non-null JSON value."""
    if key in TEXT:
        return True, value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    if isinstance(value, bool):
        return False, None
    if key == "version":
        if isinstance(value, int):
            return (True, value) if -(2**63) <= value < 2**63 else (False, None)
        if isinstance(value, str) and re.fullmatch(r"\s*[+-]?\d+\s*", value):
            n = int(value)
            return (True, n) if -(2**63) <= n < 2**63 else (False, None)
        return False, None
    if key in ("notional", "price"):
        if isinstance(value, (int, float, Decimal)) or isinstance(value, str):
            try:
                d = Decimal(str(value).strip())
            except InvalidOperation:
                return False, None
            if not d.is_finite():
                return False, None
            q = d.quantize(Decimal("0.01") if key == "notional" else Decimal("0.000001"), rounding=ROUND_HALF_UP)
            return (True, q) if abs(q) < LIMIT[key] else (False, None)
        return False, None
    if key in ("trade_date", "maturity_date"):
        if isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
            try:
                return True, dt.date.fromisoformat(value)
            except ValueError:
                return False, None
        return False, None
    if key == "event_timestamp":
        m = ISO.match(value) if isinstance(value, str) else None
        if not m:
            return False, None
        try:
            t = m.group(2) + (":00" if len(m.group(2)) == 5 else "")
            return True, dt.datetime.fromisoformat(f"{m.group(1)}T{t[:15]}")
        except ValueError:
            return False, None
    raise KeyError(key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lenient_staging_and_uncastable_values(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    raw = jobs.raw_messages(spark, d).selectExpr("to_json(raw_payload) AS j", "source_file_name", "line_no").collect()
    staged = {}
    for r in jobs.stage_messages_lenient(spark, d).withColumnRenamed("source_file_name", "f").collect():
        staged.setdefault(r.f, []).append(r)
    bad_expected = set()
    expected_rows = {}
    for r in raw:
        payload = json.loads(r.j, parse_float=Decimal)
        values = {}
        for key in PAYLOAD_KEYS:
            v = payload.get(key) if isinstance(payload, dict) else None
            if v is None:
                values[key] = None
                continue
            ok, typed = convert(key, v)
            values[key] = typed if ok else None
            if not ok:
                bad_expected.add((r.source_file_name, r.line_no, key))
        expected_rows.setdefault(r.source_file_name, []).append(tuple(values[k] for k in PAYLOAD_KEYS))
    got_rows = {f: [tuple(getattr(x, k) for k in PAYLOAD_KEYS) for x in rows] for f, rows in staged.items()}
    def key(t):
        return tuple((x is None, str(x)) for x in t)

    assert {f: sorted(v, key=key) for f, v in got_rows.items()} == {f: sorted(v, key=key) for f, v in expected_rows.items()}
    bad_got = {(x.source_file_name, x.line_no, x.field) for x in jobs.uncastable_values(spark, d).collect()}
    assert bad_got == bad_expected
