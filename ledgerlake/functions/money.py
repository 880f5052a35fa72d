"""Exact decimal arithmetic for value and profit.

Spark types ``decimal(30,15) * decimal(20,2)`` as ``decimal(38,6)`` and rounds
the product to 6 places, so truncating that result can be off by one
(0.9999999 x 1.00 would become 1).  The helpers here split a quantity into
its whole and fractional parts so that every intermediate product fits a
decimal type without rounding:

* whole x price has scale 2 and is exact as ``decimal(38,2)``;
* fraction x price is at most ``decimal(16,15) x decimal(21,2)``, which is
  exactly ``decimal(38,17)``;
* the sum of a ``decimal(22,2)`` and a ``decimal(36,17)`` is exactly
  ``decimal(38,17)``.

The results are exact for quantities with at most 15 decimals and 23 integer
digits, factors with 2 decimals and at most 19 integer digits, and products
below 10^20, which covers every figure that is reported as a bigint.  A figure
beyond its type is NULL, so that one absurd row does not stop a job; totals then
count it as unpriced.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION = "decimal(16,15)"
_WHOLE = "decimal(23,0)"
_FRACTION_PRODUCT = "decimal(36,17)"
_WHOLE_PRODUCT = "decimal(22,2)"


def _parts(qty: Column) -> tuple[Column, Column]:
    fraction = (qty % F.lit(1)).cast(_FRACTION)
    whole = (qty - fraction).try_cast(_WHOLE)
    return whole, fraction


def exact_product(qty: Column, factor: Column, minus: Column | None = None) -> Column:
    """``qty * factor - minus`` without rounding, as ``decimal(38,17)``.

    ``qty`` has at most 15 decimals; ``factor`` and ``minus`` have 2.  NULL in
    any input gives NULL.
    """
    whole, fraction = _parts(qty)
    whole_part = whole * factor
    if minus is not None:
        whole_part = whole_part - minus
    fraction_part = (fraction * factor).try_cast(_FRACTION_PRODUCT)
    return whole_part.try_cast(_WHOLE_PRODUCT) + fraction_part


def truncate_to_long(amount: Column) -> Column:
    """Drop the fraction toward zero (a decimal to bigint cast truncates)."""
    return amount.try_cast("bigint")


def round_to_long(amount: Column) -> Column:
    """Round half away from zero to a whole number."""
    return F.round(amount, 0).try_cast("bigint")


def round_half_away(amount: Column, places: int, precision: int) -> Column:
    """Round half away from zero to ``places`` decimals as ``decimal(precision, places)``."""
    return F.round(amount, places).try_cast(f"decimal({precision},{places})")


def to_money(amount: Column) -> Column:
    """Store an amount with the money type: 2 places, halves away from zero."""
    return round_half_away(amount, 2, 20)
