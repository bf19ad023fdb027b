"""Exact sums and means, regardless of rating magnitude or summation order."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    rint,
    when,
    xxhash64,
)

RANKING_DECIMALS = 9

_LIMB_BASE = 1_000_000_000


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def ceil_fraction(count_column: str, fraction: Fraction) -> Column:
    """Return the ceiling of a count multiplied by `fraction`, without floating-point error."""
    return integer_divide(
        col(count_column) * fraction.numerator + (fraction.denominator - 1),
        fraction.denominator,
    )


def exact_sum(column: str) -> Column:
    """Sum a bigint column as a decimal; return null if there are no values.

    Raw deliveries may contain 18-digit ratings, ten of which can overflow a bigint. Summing the
    high and low digits separately keeps the per-row arithmetic in native integers.
    """
    value = col(column)
    return F.sum(integer_divide(value, _LIMB_BASE)).cast(
        "decimal(20,0)"
    ) * _LIMB_BASE + F.sum(value % _LIMB_BASE)


def coalesce_zero(value: Column | str) -> Column:
    """Return `value`, or 0 if it is null."""
    return coalesce(value, lit(0))


def bigint_sum(column: str) -> Column:
    """Sum a column as a bigint; return 0 if there are no values, and null only on overflow."""
    return coalesce_zero(exact_sum(column)).try_cast("bigint")


def clamp(value: Column, lower: Column, upper: Column) -> Column:
    """Clamp `value` to the range from `lower` to `upper`."""
    return least(greatest(value, lower), upper)


def rounded_mean(total_column: str, count_column: str) -> Column:
    """Return total / count rounded half away from zero to two decimals, or null for a zero count.

    Rounding uses integer arithmetic, so floating-point error cannot affect a tie such as 3.445.
    """
    total = col(total_column).cast("decimal(34,0)")
    count = col(count_column).cast("decimal(20,0)")
    shifted = F.abs(total) * 200 + count
    magnitude = (shifted - shifted % (count * 2)) / (count * 200)
    return when(count > 0, when(total < 0, -magnitude).otherwise(magnitude)).cast(
        "double"
    )


def quantize_score(column: str) -> Column:
    """Quantize a score to units of 1e-9, so floating-point summation error cannot break rank ties.

    `round` would do the same through a decimal string conversion, which is many times slower.
    """
    shifted = col(column) * 10.0**RANKING_DECIMALS + 0.5
    nearest = rint(shifted)
    return nearest - (nearest > shifted).cast("int")


def round_to_ranking_precision(column: str) -> Column:
    """Round a score to the precision of `quantize_score`, so scores are monotonic in rank order."""
    return quantize_score(column) / 10.0**RANKING_DECIMALS


def deterministic_noise(*seeds: Column) -> Column:
    """Return a deterministic pseudo-random number in [-1, 1] that is stable across task retries."""
    return xxhash64(*seeds) / float(2**63)
