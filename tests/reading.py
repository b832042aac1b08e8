"""The disposition rules read plainly, one message at a time."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

COLUMNS = (
    "trade_id, version, trade_date, maturity_date, counterparty, instrument_type, notional, "
    "currency, price, status, source_system, event_timestamp, source_file_name, loaded_at"
).split(", ")
#: What decides which of a version's messages is newest; NULL counts as greatest.
RECENCY = (
    "event_timestamp, loaded_at, source_file_name, trade_date, maturity_date, counterparty, "
    "instrument_type, notional, currency, price, status, source_system"
).split(", ")
CURRENCIES = {"USD", "EUR", "GBP", "JPY", "INR", "AUD", "CHF"}


def broken_rule(m: dict) -> str | None:
    """The first content rule that the newest message of its version breaks."""
    if m["notional"] is not None and m["notional"] <= 0:
        return "REJECTED_INVALID_NOTIONAL"
    if m["currency"] is not None and m["currency"] not in CURRENCIES:
        return "REJECTED_INVALID_CURRENCY"
    if m["maturity_date"] is None:
        return None
    if m["trade_date"] is not None and m["maturity_date"] < m["trade_date"]:
        return "REJECTED_INVALID_DATES"
    if m["loaded_at"] is not None and m["maturity_date"] < m["loaded_at"].date():
        return "REJECTED_PAST_MATURITY"
    return None


def dispositions(rows: list[tuple]) -> list[tuple]:
    """Each row of ``COLUMNS`` with its disposition added."""
    trades = defaultdict(lambda: defaultdict(list))
    for row in rows:
        m = dict(zip(COLUMNS, row))
        trades[m["trade_id"]][m["version"]].append((row, m))
    out = []
    for versions in trades.values():
        highest = max((v for v in versions if v is not None), default=None)
        for version, messages in versions.items():
            if version is not None and version < highest:
                out += [(*row, "REJECTED_LOWER_VERSION") for row, _ in messages]
                continue
            messages.sort(key=lambda rm: [(rm[1][c] is None, rm[1][c]) for c in RECENCY])
            newest, m = messages.pop()
            out.append((*newest, broken_rule(m) or "VALID_CURRENT"))
            out += [(*row, "SUPERSEDED_SAME_VERSION") for row, _ in messages]
    return out


def add_classified(con) -> None:
    """Give a DuckDB connection that knows ``trade_messages`` a table ``classified``."""
    import pandas as pd

    rows = dispositions(con.execute(f"SELECT {', '.join(COLUMNS)} FROM trade_messages").fetchall())
    con.execute(f"CREATE TABLE classified AS SELECT {', '.join(COLUMNS)}, '' AS disposition FROM trade_messages LIMIT 0")
    frame = pd.DataFrame(rows, columns=[*COLUMNS, "disposition"], dtype=object)
    types = dict(con.execute("SELECT column_name, data_type FROM duckdb_columns() WHERE table_name = 'classified'").fetchall())
    text = frame.map(lambda v: None if v is None else v.isoformat(" ") if isinstance(v, dt.datetime) else str(v))
    con.register("plain_reading", text.astype("string"))
    con.execute("INSERT INTO classified SELECT " + ", ".join(f"CAST({c} AS {types[c]})" for c in text.columns) + " FROM plain_reading")
