"""Display formatting for dollar amounts, percentages, truncated names and discount bands."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dollars(value: Column, places: int = 0) -> Column:
    """Format an amount like `$1,234,568`, using half-even rounding."""
    return F.concat(F.lit("$"), F.format_number(F.bround(value, places), places))


def thousands_of_dollars(value: Column) -> Column:
    """Format an amount like `$1235K`, using half-even rounding."""
    return F.concat(F.lit("$"), F.bround(value / 1000).cast("string"), F.lit("K"))


def percent_label(percentage: Column) -> Column:
    """Format an already rounded decimal like `27.0%`."""
    return F.concat(percentage.cast("string"), F.lit("%"))


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate text to `max_length` characters, appending an ellipsis if it was longer."""
    truncated = F.concat(F.substring(text, 1, max_length), F.lit("…"))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def discount_band(discount: Column, edges: Sequence[float]) -> Column:
    """Return a discount's band label, given inclusive upper bounds as increasing fractions.

    Edges of 0.10 and 0.20 give `No Discount`, `1–10%`, `11–20%` and `20%+`. A negative discount
    falls in the lowest numeric band, and a null discount in the highest.
    """
    percents = [Decimal(str(edge)) * 100 for edge in edges]
    bounds = list(zip([0, *percents], percents))
    if not bounds or any(upper <= lower or upper % 1 for lower, upper in bounds):
        raise ValueError(
            f"Band edges must be rising whole percentages above zero, not {edges}."
        )
    band = F.when(discount == 0, "No Discount")
    for lower, upper in bounds:
        band = band.when(discount <= upper / 100, f"{lower + 1:.0f}–{upper:.0f}%")
    return band.otherwise(f"{percents[-1]:.0f}%+")
