"""Numeric expressions that return null for undefined results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.functions import ColumnOrName, as_column

DAYS_PER_YEAR = 365

# Beyond this many decimals, a floating-point sum of fractions depends on summation order.
STABLE_SUM_DECIMALS = 12

# Hart's (1968) rational approximation 5666 of the normal tail, highest power first.
_TAIL_NUMERATOR = (
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace infinite and NaN values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def positive_or_null(value: ColumnOrName) -> Column:
    """Replace zero and negative values with null."""
    value = as_column(value)
    return F.when(value > 0, value)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.zeroifnull(value)


def simple_return(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Compute the simple return from ``old`` to ``new``; exactly 0 when they are equal."""
    return F.try_divide(new, old) - 1


def annualized_return(growth_factor: ColumnOrName, days: ColumnOrName) -> Column:
    """Compute the compound annual return implied by ``growth_factor`` over ``days`` days."""
    return finite_or_null(
        F.pow(growth_factor, F.try_divide(F.lit(DAYS_PER_YEAR), days)) - 1
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Unlike ``least``/``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def deterministic_sum(value: ColumnOrName) -> Column:
    """Aggregate: sum fractions, rounding to remove row-order effects; 0 if there are no values."""
    return F.round(zero_if_null(F.sum(value)), STABLE_SUM_DECIMALS)


def array_sum(values: str) -> str:
    """Build a SQL expression that sums an array of doubles in element order."""
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def elementwise_sum(values: str, order_by: str) -> str:
    """Build a SQL aggregate that sums equal-length arrays element-wise, sorted by ``order_by``."""
    arrays = f"sort_array(collect_list(struct({order_by}, {values}))).{values}"
    merge_expr = "(total, more) -> zip_with(total, more, (x, y) -> x + y)"
    return f"aggregate(slice({arrays}, 2, int(count(*))), {arrays}[0], {merge_expr})"


def correlation(x: str, y: str) -> Column:
    """Aggregate: Pearson correlation over non-null pairs; null if either column is constant."""
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.try_divide(F.regr_sxy(y, x), denominator)


def normal_cdf(z_score: ColumnOrName) -> Column:
    """Compute the standard normal CDF, accurate to within 1e-15."""
    z_score = as_column(z_score)
    abs_z = F.least(F.abs(z_score), F.lit(40.0))
    tail = (
        F.exp(abs_z * abs_z / -2)
        * _evaluate_polynomial(abs_z, _TAIL_NUMERATOR)
        / _evaluate_polynomial(abs_z, _TAIL_DENOMINATOR)
    )
    return F.when(z_score > 0, 1 - tail).when(z_score <= 0, tail)


def _evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    return reduce(lambda acc, coefficient: x * acc + coefficient, coefficients)
