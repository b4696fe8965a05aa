"""Aggregates that are robust to constant series and floating-point summation order."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    least,
    stddev_pop,
    try_divide,
    when,
)

from tickertone.functions import ColumnOrName, as_column

_DENOISE_DECIMALS = 9


def clamped_mean(value: ColumnOrName) -> Column:
    """Compute the mean, clamped to the group's minimum and maximum.

    A plain mean of equal doubles can be off in the last digit, which would give a constant price a
    tiny return and rank it among gainers or losers.
    """
    return least(greatest(avg(value), F.min(value)), F.max(value))


def round_mean(mean: ColumnOrName, decimals: int) -> Column:
    """Round half away from zero, after removing floating-point noise due to summation order."""
    return F.round(F.round(mean, _DENOISE_DECIMALS), decimals)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct values."""
    return F.min(value) < F.max(value)


def safe_corr(
    x: ColumnOrName, y: ColumnOrName, min_pairs: int, window: WindowSpec | None = None
) -> Column:
    """Compute the Pearson correlation of the non-null pairs in a group or ``window``.

    Returns null if there are fewer than ``min_pairs`` pairs or either column is constant, in which
    case Spark's ``corr`` raises in ANSI mode.
    """
    x, y = as_column(x), as_column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    both_vary = (apply_window(F.min(x)) < apply_window(F.max(x))) & (
        apply_window(F.min(y)) < apply_window(F.max(y))
    )
    corr = try_divide(
        apply_window(covar_pop(x, y)),
        apply_window(stddev_pop(x)) * apply_window(stddev_pop(y)),
    )
    return when((apply_window(count(x)) >= min_pairs) & both_vary, clamp_unit(corr))


def clamp_unit(value: Column) -> Column:
    """Clamp a value to [-1, 1], preserving nulls."""
    return when(value > 1, 1.0).when(value < -1, -1.0).otherwise(value)
