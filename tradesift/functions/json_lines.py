"""Judging JSON-lines text: blank, exactly one well-formed JSON value, or broken.

Spark's variant parser rejects NaN, single quotes, trailing commas, leading
zeros, raw control characters and duplicate keys, but it can stop after the
first complete value and ignore what follows.  Parsing the line twice, once
wrapped as the only element of an array and once as the only member of an
object, closes that gap: text after the value must then be a ``]`` (which
breaks the object wrapper) or a ``}`` or ``,`` (which breaks the array
wrapper), so both wrappers parse only when the line is exactly one value.
Everything runs inside the JVM as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradesift.schema import BAD, BLANK, GOOD

# JSON insignificant white space (RFC 8259): space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\r\n"


def trimmed(line: Column) -> Column:
    """The line without leading and trailing JSON white space."""
    return F.btrim(line, F.lit(JSON_WHITESPACE))


def _as_array(line: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), trimmed(line), F.lit("]")))


def _as_member(line: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit('{"k":'), trimmed(line), F.lit("}")))


def line_verdict(line: Column) -> Column:
    """BLANK, GOOD (exactly one RFC 8259 value, no repeated keys) or BAD."""
    return (
        F.when(trimmed(line) == "", F.lit(BLANK))
        .when(_as_array(line).isNotNull() & _as_member(line).isNotNull(), F.lit(GOOD))
        .otherwise(F.lit(BAD))
    )


def line_payload(line: Column) -> Column:
    """The line's JSON value as a variant; NULL when the line is not GOOD."""
    member = _as_member(line)
    return F.when(_as_array(line).isNotNull(), F.try_variant_get(member, "$.k", "variant"))


def judged_lines(lines, text_col: str = "line_text"):
    """Add ``verdict`` and ``payload`` (variant, NULL unless GOOD), parsing each wrapper once."""
    t = trimmed(F.col(text_col))
    parsed = lines.withColumn(
        "_array_ok", F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))).isNotNull()
    ).withColumn("_member", F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit("}"))))
    verdict = (
        F.when(t == "", F.lit(BLANK))
        .when(F.col("_array_ok") & F.col("_member").isNotNull(), F.lit(GOOD))
        .otherwise(F.lit(BAD))
    )
    return (
        parsed.withColumn("verdict", verdict)
        .withColumn(
            "payload",
            F.when(F.col("verdict") == GOOD, F.try_variant_get("_member", "$.k", "variant")),
        )
        .drop("_array_ok", "_member")
    )
