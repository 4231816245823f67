"""Threshold comparisons with a small tolerance.

Votes and labels compare doubles against thresholds; a tolerance keeps a value
that lands on a threshold up to the last bit from flipping the outcome.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOL = 1e-9


def _c(x) -> Column:
    """Columns pass through, strings name columns, numbers become literals."""
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def approx_gt(x, y, tol: float = TOL) -> Column:
    return (_c(x) - _c(y)) > tol


def approx_ge(x, y, tol: float = TOL) -> Column:
    return (_c(x) - _c(y)) >= -tol


def approx_lt(x, y, tol: float = TOL) -> Column:
    return (_c(x) - _c(y)) < -tol


def approx_le(x, y, tol: float = TOL) -> Column:
    return (_c(x) - _c(y)) <= tol


def approx_sign(x, tol: float = TOL) -> Column:
    """+1, -1 or 0 as an int; NULL input gives 0."""
    v = _c(x)
    return (F.when(v > tol, 1).when(v < -tol, -1).otherwise(0)).cast("int")
