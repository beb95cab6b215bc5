"""Arithmetic that is independent of Spark's summation order, and log transforms for the models."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expm1,
    isnan,
    lit,
    log1p,
    nullif,
    pmod,
    raise_error,
    rint,
    struct,
    when,
    zeroifnull,
)

from footfall.functions.columns import ColumnOrName, as_column

# Holds head counts below 10^12 to six decimal places. A squared difference still fits Spark's 38-digit precision.
_COUNT_DECIMAL_TYPE = "decimal(18,6)"

# Squares of counts below this limit can be summed as decimals over 10^11 rows without overflow.
_MAX_EXACT_SUMMAND = 1e7

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def round_half_even(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Divide two integers and round half to even. Return null if the denominator is 0.

    Means of tenths often fall exactly on a tie, where floating-point error could round them either way, so this uses
    integer arithmetic. The denominator must not be negative.
    """
    scaled = as_column(numerator).cast("bigint") * 10**digits
    divisor = nullif(as_column(denominator).cast("bigint"), lit(0))
    remainder = pmod(scaled, divisor)
    floor = call_function("div", scaled - remainder, divisor)
    # Adding the floor's parity rounds a tie up when the floor is odd, and has no effect on non-ties.
    rounds_up = remainder * 2 + pmod(floor, lit(2)) > divisor
    return (floor + rounds_up.cast("bigint")) / 10**digits


def parse_number(text: ColumnOrName) -> Column:
    """Parse an entire string in decimal notation as a finite double. Return null for anything else, such as ``NaN``."""
    number = when(
        as_column(text).rlike(_DECIMAL_PATTERN), as_column(text).try_cast("double")
    )
    return when(F.abs(number) < math.inf, number)


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN, which some tools write for missing values, with null."""
    return when(~isnan(number), as_column(number))


def exact_error(forecast: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return forecast minus actual as a decimal, so that error sums and ties are exact.

    A null or NaN forecast counts as 0. Decimal overflow raises an error; :func:`squared_error_sum` has no such limit.
    """
    predicted = zeroifnull(nan_to_null(forecast))
    overflow_error = raise_error(
        concat(
            predicted.cast("string"), lit(" is too large a head count to score exactly")
        )
    )
    return (
        coalesce(predicted.try_cast(_COUNT_DECIMAL_TYPE), overflow_error)
        - as_column(actual).cast(_COUNT_DECIMAL_TYPE)
    ).cast(_COUNT_DECIMAL_TYPE)


def squared_error(forecast: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the square of :func:`exact_error`."""
    error = exact_error(forecast, actual)
    return error * error


def squared_error_sum(forecast: ColumnOrName, actual: ColumnOrName) -> Column:
    """Aggregate squared errors of any magnitude into a struct that sorts by their sum, which is stored in ``value``.

    A null or NaN forecast counts as 0. Counts below ``_MAX_EXACT_SUMMAND`` with at most six decimal places are summed
    exactly, preserving ties. The rest are summed as doubles, so huge or infinite forecasts get huge or infinite scores.
    """
    counts = predicted, observed = zeroifnull(nan_to_null(forecast)).cast(
        "double"
    ), as_column(actual).cast("double")
    fits_decimal = [
        (F.abs(count) < _MAX_EXACT_SUMMAND) & (rint(count * 1e6) / 1e6 == count)
        for count in counts
    ]
    is_exact = fits_decimal[0] & fits_decimal[1]
    exact_sum = sum_or_zero(
        squared_error(when(is_exact, predicted), when(is_exact, observed))
    )
    total = exact_sum.cast("double") + sum_or_zero(
        when(~is_exact, (predicted - observed) ** 2)
    )
    return struct(total.alias("value"), exact_sum.alias("exact_part"))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def log_label(count: ColumnOrName) -> Column:
    """Return the training label ln(1 + count), or null where it is undefined."""
    return log1p(count)


def to_count(prediction: ColumnOrName, scale: float = 1.0) -> Column:
    """Convert a log-scale prediction to a scaled head count, truncated toward zero. Return null on bigint overflow."""
    return (expm1(prediction) * scale).try_cast("bigint")
