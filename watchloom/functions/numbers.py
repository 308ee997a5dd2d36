"""Numeric helpers that handle NaN, infinity, floating-point error and malformed input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchloom.functions.columns import all_of, column

# Compare scores at this precision so that floating-point error does not affect flags or rankings.
COMPARISON_DECIMALS = 9

DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def is_finite(*values: Column | str) -> Column:
    """Return true where no value is NaN or infinite. Spark orders NaN above infinity, so ``NaN > 90`` is true."""
    return all_of(F.abs(value) < math.inf for value in values)


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), column(value))


def round_for_comparison(value: Column | str) -> Column:
    return F.round(value, COMPARISON_DECIMALS)


def exceeds(value: Column | str, threshold: float) -> Column:
    """Test ``round_for_comparison(value) > threshold``, short-circuiting to skip costly rounding for most rows."""
    return (column(value) > threshold) & (round_for_comparison(value) > threshold)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or return null. Spark's own cast would also accept ``NaN`` or ``1d``."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
