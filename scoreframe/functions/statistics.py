"""Correlation aggregates that return null when undefined, rather than NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, least, sqrt, stddev_pop, try_divide, when

# Residual variance below this fraction of a variable's total variance is treated as zero.
_EPSILON = 1e-12


def correlation(x: Column, y: Column) -> Column:
    """Return an aggregate for the Pearson correlation of two non-null columns."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )


def partial_correlation(x: Column, y: Column, z: Column) -> Column:
    """Return an aggregate for the partial correlation of ``x`` and ``y``, controlling for ``z``."""
    r_xz, r_yz = correlation(x, z), correlation(y, z)
    x_residual_var = 1 - r_xz**2
    y_residual_var = 1 - r_yz**2
    is_defined = least(x_residual_var, y_residual_var) > _EPSILON
    return when(
        is_defined,
        (correlation(x, y) - r_xz * r_yz) / sqrt(x_residual_var * y_residual_var),
    )
