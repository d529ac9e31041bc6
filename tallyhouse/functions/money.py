"""Exact arithmetic on monetary amounts.

Amounts are decimals throughout, so totals do not depend on the order in which partitions are
aggregated. Rounding is half-up (away from zero), and division by zero returns null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(38, 2)
PER_UNIT_TYPE = DecimalType(24, 8)


def to_amount(value: Column | str) -> Column:
    """Cast a value to `AMOUNT_TYPE` for reporting, replacing null with 0."""
    return F.coalesce(value, F.lit(0)).cast(AMOUNT_TYPE)


def total(value: Column | str) -> Column:
    """Sum a monetary column over a group, returning 0 if it has no non-null values."""
    return to_amount(F.sum(value))


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return `numerator / denominator` rounded once, to `places` (at most 5) decimal places.

    Spark rounds a high-precision decimal quotient to six places, so double rounding can round
    0.004999... up. To avoid this, the quotient is first truncated exactly to `places + 1` places.
    """
    scale_factor = 10 ** (places + 1)
    scaled = numerator * F.lit(scale_factor).cast(DecimalType(places + 2, 0))
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return F.round(truncated / scale_factor, places).cast(DecimalType(38, places))


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, rounded to one decimal place."""
    return ratio(part * 100, whole, 1)


def quotient(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def revenue_per_unit(revenue: Column, quantity: Column) -> Column:
    """Return a line item's `revenue / quantity`, rounded to 8 decimal places.

    Decimal division is several times slower than the rest of a scan. Amounts that fit in 64 bits
    when scaled by 10^9 therefore use integer division, which truncates exactly at 9 places.
    """
    scaled_revenue = (revenue * 10**9).try_cast("bigint")
    truncated = F.call_function(
        "div", scaled_revenue, F.nullif(quantity, F.lit(0))
    ) * Decimal("1e-9")
    return F.coalesce(
        truncated.cast(PER_UNIT_TYPE),
        F.try_divide(revenue, quantity).cast(PER_UNIT_TYPE),
    )


def line_revenue(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """Return a line item's revenue net of discount, rounded to whole cents."""
    return F.round(unit_price * quantity * (1 - discount), 2).cast(AMOUNT_TYPE)
