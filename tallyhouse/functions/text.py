"""String helpers for stable identifiers and number formatting."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import column

# Precision is low enough that scaling to thousands, millions or percent loses no digits.
_DISPLAY_DECIMAL = "decimal(31,9)"


def to_identifier(text: Column | str) -> Column:
    """Upper-case the text and join its runs of ASCII letters and digits with underscores."""
    return F.btrim(F.regexp_replace(F.upper(text), "[^A-Z0-9]+", "_"), F.lit("_"))


def surround(prefix: str, text: Column, suffix: str = "") -> Column:
    """Add a literal prefix and suffix to the text. Returns null if the text is null."""
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def round_half_up(value: Column | str, scale: int) -> Column:
    """Round to a decimal with ``scale`` places, with ties rounded away from zero.

    The value is first cast to nine decimal places to absorb floating-point error, so that
    0.12499999999999999 is treated as 0.125.
    """
    return F.round(column(value).try_cast("decimal(38,9)"), scale)


def format_plain_number(value: Column | str, scale: int = 0) -> Column:
    """Format a number without scientific notation, thousands separators or negative zero."""
    return round_half_up(value, scale).cast("string")


def display_value(value: Column | str, unit: Column | str) -> Column:
    """Format a value for display: $1.2M, $3.4K, $56, 12.5%, 150 bps, 0.75x or 1,200.

    Uses half-even rounding. A negative value keeps its sign even when it rounds to zero.
    """
    value, unit = column(value), column(unit)
    magnitude = F.abs(value).try_cast(_DISPLAY_DECIMAL)
    integer_text = F.format_number(F.bround(magnitude, 0), 0)

    def format_scaled(factor: str, scale: int) -> Column:
        return F.bround(magnitude * Decimal(factor), scale).cast("string")

    currency_text = (
        F.when(magnitude >= 1_000_000, surround("$", format_scaled("0.000001", 1), "M"))
        .when(magnitude >= 1_000, surround("$", format_scaled("0.001", 1), "K"))
        .otherwise(surround("$", integer_text))
    )
    text = (
        F.when(unit == "currency", currency_text)
        .when(unit == "percentage", surround("", format_scaled("100", 1), "%"))
        .when(unit == "basis_points", surround("", integer_text, " bps"))
        .when(unit == "ratio", surround("", format_scaled("1", 2), "x"))
        .otherwise(integer_text)
    )
    return F.concat(F.when(value < 0, "-").otherwise(""), text)


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none matches."""
    (label, cond), *remaining = conditions.items()
    case_expr = F.when(cond, label)
    for label, cond in remaining:
        case_expr = case_expr.when(cond, label)
    return case_expr
