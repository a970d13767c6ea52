"""Aggregates that stay well defined when a column is constant."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamped_mean(value_col: str) -> Column:
    """Return the mean clamped to [min, max], so it is exact for a constant despite rounding."""
    return F.least(F.greatest(F.avg(value_col), F.min(value_col)), F.max(value_col))


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (where `corr` fails)."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(_is_non_constant(x) & _is_non_constant(y), coefficient)


def fit_linear_regression(y: str, x: str) -> list[Column]:
    """Fit `slope` and `intercept` by least squares; both are null when x is constant."""
    return [
        F.when(_is_non_constant(x), F.regr_slope(y, x)).alias("slope"),
        F.when(_is_non_constant(x), F.regr_intercept(y, x)).alias("intercept"),
    ]


def _is_non_constant(value_col: str) -> Column:
    # Rounding can make a variance merged across partitions nonzero. Min and max are exact.
    return F.min(value_col) < F.max(value_col)
