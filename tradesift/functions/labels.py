"""Display strings for the reports, built from JVM-side string functions.

Amounts are formatted from their value as a double, as the operations view
shows them: ``format_number`` rounds half-even on the binary value and adds
comma thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of dispositions; any other code is shown as it is.
REASON_LABELS = {
    "REJECTED_LOWER_VERSION": "Lower version",
    "SUPERSEDED_SAME_VERSION": "Superseded (same version)",
    "REJECTED_PAST_MATURITY": "Past maturity",
    "REJECTED_INVALID_NOTIONAL": "Invalid notional",
    "REJECTED_INVALID_CURRENCY": "Invalid currency",
    "REJECTED_INVALID_DATES": "Invalid dates",
}


def reason_label(reason: Column) -> Column:
    """Display label of a rejection reason; unknown codes pass through."""
    mapping = F.create_map(*[F.lit(x) for kv in REASON_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, reason), reason)


def count_label(n: Column) -> Column:
    """A count with comma thousands separators, such as 12,345."""
    return F.format_number(n.cast("double"), 0)


def whole_money_label(amount: Column) -> Column:
    """``$`` then the amount rounded to whole units with separators; the sign follows the ``$``."""
    return F.concat(F.lit("$"), F.format_number(amount.cast("double"), 0))


def compact_money_label(amount: Column) -> Column:
    """``$1.2B`` / ``$3.4M`` / ``$5.6K`` / ``$789``; the unit is chosen before rounding."""
    v = amount.cast("double")
    a = F.abs(v)

    def scaled(div: float, unit: str) -> Column:
        return F.concat(F.lit("$"), F.format_number(v / F.lit(div), 1), F.lit(unit))

    return (
        F.when(a >= 1e9, scaled(1e9, "B"))
        .when(a >= 1e6, scaled(1e6, "M"))
        .when(a >= 1e3, scaled(1e3, "K"))
        .otherwise(F.concat(F.lit("$"), F.format_number(v, 0)))
    )


def percent_legend(name: str, pct: Column) -> Column:
    """``Active (62%)``: the percent rounded half-even to a whole number."""
    whole = F.bround(pct.cast("double"), 0).cast("long")
    return F.concat(F.lit(f"{name} ("), whole.cast("string"), F.lit("%)"))
