"""Column lists, types, dispositions and rule settings shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve keys a trade message carries, in staging order.
PAYLOAD_KEYS = [
    "trade_id",
    "version",
    "trade_date",
    "maturity_date",
    "counterparty",
    "instrument_type",
    "notional",
    "currency",
    "price",
    "status",
    "source_system",
    "event_timestamp",
]

# Staged message: the twelve keys plus file lineage.
MESSAGE_COLUMNS = PAYLOAD_KEYS + ["source_file_name", "loaded_at"]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("maturity_date", T.DateType()),
        T.StructField("counterparty", T.StringType()),
        T.StructField("instrument_type", T.StringType()),
        T.StructField("notional", T.DecimalType(38, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("price", T.DecimalType(38, 6)),
        T.StructField("status", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("source_file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Fact tables rename the booking status so it is not confused with trade_status.
FACT_MESSAGE_COLUMNS = [
    "booking_status" if c == "status" else c for c in MESSAGE_COLUMNS
]
VALID_COLUMNS = FACT_MESSAGE_COLUMNS + ["trade_status", "processed_at"]
AUDIT_COLUMNS = FACT_MESSAGE_COLUMNS + ["rejection_reason", "rejected_at"]

# Key of the append-only audit log.
AUDIT_KEY = ["trade_id", "version", "source_file_name"]

# Dispositions, in rule order.
VALID_CURRENT = "VALID_CURRENT"
SUPERSEDED = "SUPERSEDED_SAME_VERSION"
LOWER_VERSION = "REJECTED_LOWER_VERSION"
INVALID_NOTIONAL = "REJECTED_INVALID_NOTIONAL"
INVALID_CURRENCY = "REJECTED_INVALID_CURRENCY"
INVALID_DATES = "REJECTED_INVALID_DATES"
PAST_MATURITY = "REJECTED_PAST_MATURITY"
REJECTION_PREFIX = "REJECTED_"

DISPOSITIONS = [
    VALID_CURRENT,
    SUPERSEDED,
    LOWER_VERSION,
    INVALID_NOTIONAL,
    INVALID_CURRENCY,
    INVALID_DATES,
    PAST_MATURITY,
]
REJECTION_REASONS = [LOWER_VERSION, INVALID_NOTIONAL, INVALID_CURRENCY, INVALID_DATES, PAST_MATURITY]

ACTIVE = "ACTIVE"
EXPIRED = "EXPIRED"
TRADE_STATUSES = [ACTIVE, EXPIRED]

# Currencies the build accepts unless a reference table says otherwise.
DEFAULT_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "INR", "AUD", "CHF"]

# Manifest verdicts.
LOADED = "LOADED"
QUARANTINED = "QUARANTINED"
FAILED = "FAILED"

# Line verdicts of the JSON-lines parser.
BLANK = "BLANK"
GOOD = "GOOD"
BAD = "BAD"

# Files a load run picks up from the inbox (exact, case-sensitive suffix).
INBOX_SUFFIX = ".jsonl"


def _fact_fields() -> list[T.StructField]:
    return [
        T.StructField("booking_status", f.dataType) if f.name == "status" else f for f in MESSAGE_SCHEMA.fields
    ]


VALID_SCHEMA = T.StructType(
    _fact_fields()
    + [T.StructField("trade_status", T.StringType()), T.StructField("processed_at", T.TimestampNTZType())]
)
AUDIT_SCHEMA = T.StructType(
    _fact_fields()
    + [T.StructField("rejection_reason", T.StringType()), T.StructField("rejected_at", T.TimestampNTZType())]
)
