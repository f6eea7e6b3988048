"""Numeric conversions. The library always represents missing numbers as null, never NaN."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, nanvl, rint, when

# A decimal number with optional sign and exponent. A cast alone would also accept "NaN" and "1.5d".
_DECIMAL = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_PLAIN_DIGITS = r"\A\d{1,18}\z"

# Rankings compare scores at this precision so that summation order cannot affect ties.
RANKING_DECIMALS = 9


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not a decimal number."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse ``text`` such as "2000", "2000.0" or "2e3" as a 64-bit integer; null if invalid."""
    magnitude = F.abs(parse_number(text))
    as_decimal = text.try_cast("decimal(38,18)")
    return (
        when(text.rlike(_PLAIN_DIGITS), text.try_cast("long"))
        .when(magnitude == 0, 0)
        .when(
            (magnitude >= 1) & (as_decimal == floor(as_decimal)),
            as_decimal.try_cast("long"),
        )
    )


def is_fractional(text: Column) -> Column:
    """Check whether ``text`` is a number but not a 64-bit integer. False for non-numeric text."""
    return parse_whole_number(text).isNull() & text.isNotNull() & text.rlike(_DECIMAL)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back."""
    factor = 10.0**decimals
    # Adding zero normalises -0.0 to 0.0.
    return rint(value * factor) / factor + 0.0


def outside(value: Column, bounds: tuple[float, float]) -> Column:
    """Check whether ``value`` is outside the inclusive ``bounds``. False for nulls."""
    return coalesce(~value.between(*bounds), lit(False))


def clip(value: Column, bounds: tuple[float, float]) -> Column:
    """Clip ``value`` to ``bounds``, preserving nulls."""
    low, high = bounds
    return when(value < low, low).when(value > high, high).otherwise(value)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``terms``, or 0 if there are none."""
    return reduce(add, list(terms) or [lit(0)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the ``conditions`` that are true in each row, treating null as false."""
    return total(when(condition, 1).otherwise(0) for condition in conditions)
