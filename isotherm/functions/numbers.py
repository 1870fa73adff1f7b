"""Numeric expressions that tolerate edge-case values and are independent of row order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_LIMIT = 1e9
_DECIMAL_LIMIT = 1e19
_DECIMAL_TYPE = "decimal(33, 9)"
_BILLIONTHS_PER_HALF_CENT = 5_000_000


def is_finite(col_name: str) -> Column:
    """Return whether the column is finite; null stays null. Spark sorts NaN above infinity."""
    return (F.col(col_name) > -math.inf) & (F.col(col_name) < math.inf)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]. Null becomes `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide two integers; `div` truncates toward zero and `/` loses precision."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def exact_rounded_mean(col_name: str) -> Column:
    """Aggregate finite values to their exact mean, rounded half away from zero to two decimals.

    Floating-point sums depend on row order, so a mean on a rounding tie could round up in one run
    and down in the next. Each value is therefore split into whole cents (hundredths) and a
    remainder in billionths, and both are summed as integers, which is much cheaper than decimal
    arithmetic. The rare values too large for this are added afterwards in descending order of
    magnitude: as decimals if they fit, otherwise as doubles.
    """
    value = F.col(col_name)
    small_value = F.when(F.abs(value) < _INTEGER_LIMIT, value)
    cents = F.rint(small_value * 100)
    count = F.count(value)
    sum_cents = F.sum(cents.cast("bigint"))
    sum_billionths = F.sum(F.rint((small_value - cents / 100) * 1e9).cast("bigint"))

    # Rounding the mean only requires the sum and its negation, each floored to half cents.
    half_cents = floor_div(sum_billionths, _BILLIONTHS_PER_HALF_CENT) + 2 * sum_cents
    neg_half_cents = (
        floor_div(-sum_billionths, _BILLIONTHS_PER_HALF_CENT) - 2 * sum_cents
    )
    abs_mean_cents = F.call_function(
        "div", F.greatest(half_cents, neg_half_cents) + count, 2 * count
    )
    fixed_point_mean = (
        F.when(half_cents < 0, -abs_mean_cents).otherwise(abs_mean_cents) / 100
    )

    large_entry = F.when(
        F.abs(value) >= _INTEGER_LIMIT, F.struct(F.abs(value), value.alias("value"))
    )
    large_values = F.sort_array(F.collect_list(large_entry), asc=False)["value"]
    small_sum = F.zeroifnull(
        sum_cents.cast("decimal(19)") / 100 + sum_billionths.cast("decimal(19)") / 10**9
    )
    total = F.aggregate(large_values, small_sum.cast(_DECIMAL_TYPE), _add_as_decimals)
    decimal_mean = F.round(total / count.cast("decimal(10)"), 2).cast("double")
    double_mean = F.round(
        (F.aggregate(large_values, F.lit(0.0), lambda acc, x: acc + x) + small_sum)
        / count,
        2,
    )
    max_abs = F.max(F.abs(value))
    return (
        F.when(max_abs < _INTEGER_LIMIT, fixed_point_mean)
        .when(max_abs < _DECIMAL_LIMIT, decimal_mean)
        .when(count > 0, double_mean)
    )


def _add_as_decimals(total: Column, value: Column) -> Column:
    return (total + value.cast(_DECIMAL_TYPE)).cast(_DECIMAL_TYPE)
