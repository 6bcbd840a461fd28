"""Arithmetic that never raises: division by zero returns infinity and undefined results return null.

Spark sorts NaN above infinity and, in ANSI mode, raises on division by zero. These helpers handle both cases.
"""

from __future__ import annotations

import math
import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str | float

# Every double of at least this magnitude is already an integer.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def as_column(value: Operand) -> Column:
    """Convert a value to a column, treating strings as column names and other scalars as literals."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that its negation is true."""
    return F.coalesce(condition, F.lit(False))


def is_finite(value: Operand) -> Column:
    """Check whether a number is neither NaN nor infinite."""
    return F.abs(as_column(value)) < math.inf


def all_finite(values: Iterable[Operand]) -> Column:
    """Check whether every value is finite."""
    return all_of(map(is_finite, values))


def is_positive(value: Operand) -> Column:
    """Check whether a number is finite and positive, in a form that supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite(value: Operand) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def positive_or_null(value: Operand) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), as_column(value))


def nan_to_null(value: Operand) -> Column:
    """Replace NaN with null."""
    return F.nanvl(as_column(value), F.lit(None).cast("double"))


def nan_to_number(
    value: Operand, fill_value: float = 0.0, limit: float = sys.float_info.max
) -> Column:
    """Replace null and NaN with ``fill_value``, and infinity with ``limit``, preserving its sign."""
    value = nan_to_null(value)
    return F.coalesce(finite(value), F.signum(value) * limit, F.lit(fill_value))


def divide(dividend: Operand, divisor: Operand) -> Column:
    """Divide with IEEE semantics, so a non-zero number over zero is a signed infinity. 0/0 returns null."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    return nan_to_null(
        F.when(divisor == 0, dividend * F.pow(divisor, -1.0)).otherwise(
            dividend / divisor
        )
    )


def safe_divide(dividend: Operand, divisor: Operand, default: float = 0.0) -> Column:
    """Divide, returning ``default`` if the divisor is zero or either operand is null."""
    return F.coalesce(
        F.try_divide(as_column(dividend), as_column(divisor)), F.lit(default)
    )


def floor(value: Operand) -> Column:
    """Round down, returning a double to preserve very large and infinite values."""
    value = as_column(value)
    return F.when(
        F.abs(value) < _MIN_INTEGRAL_DOUBLE, F.floor(value).cast("double")
    ).otherwise(nan_to_null(value))


def ceil(value: Operand) -> Column:
    """Round up, returning a double."""
    return -floor(-as_column(value))


def floor_divide(dividend: Operand, divisor: Operand) -> Column:
    """Divide and round towards negative infinity."""
    return floor(divide(dividend, divisor))


def integer_divide(dividend: Operand, divisor: Operand) -> Column:
    """Perform exact integer division, truncating towards zero. Intended for counts and indices."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def modulo(dividend: Operand, divisor: Operand) -> Column:
    """Return the remainder of :func:`floor_divide`, with the divisor's sign, or null if the divisor is zero."""
    divisor = as_column(divisor)
    remainder = F.try_mod(as_column(dividend), divisor)
    return nan_to_null(
        F.when(
            F.signum(remainder) * F.signum(divisor) < 0, remainder + divisor
        ).otherwise(remainder)
    )


def power(base: Operand, exponent: Operand) -> Column:
    """Raise ``base`` to ``exponent``, returning null if the result is not real."""
    return nan_to_null(F.pow(as_column(base), as_column(exponent)))


def square(value: Operand) -> Column:
    """Square a value by multiplication, which is much cheaper than ``pow``."""
    value = as_column(value)
    return value * value


def sqrt(value: Operand) -> Column:
    """Return the square root, or null for negative values."""
    return nan_to_null(F.sqrt(as_column(value)))


def log(value: Operand, base: float = math.e) -> Column:
    """Return the logarithm: negative infinity for zero and null for negative values."""
    value = as_column(value)
    return nan_to_null(
        F.when(value == 0, -math.inf).otherwise(F.log(value))
    ) / math.log(base)


def clip(
    value: Operand, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    clipped = value if lower is None else F.greatest(value, F.lit(lower))
    return F.when(
        value.isNotNull(), clipped if upper is None else F.least(clipped, F.lit(upper))
    )


def sigmoid(value: Operand) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(-as_column(value)))
