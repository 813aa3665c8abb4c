"""Aggregate expressions with the exact semantics the reports need.

``percentile`` is Spark's exact, linearly interpolated quantile (position p*(n-1)).
It aggregates partially on the map side, and its buffer holds one entry per distinct
value of a group, so it stays small for times recorded in whole milliseconds.  The
approximate variants below are for columns whose distinct values are unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quizlens.functions.columns import col_of


def quantile(c: str | Column, p: float) -> Column:
    """Exact quantile interpolated at position p*(n-1)."""
    return F.percentile(col_of(c), F.lit(float(p)))


def quantiles(c: str | Column, probs: Sequence[float]) -> Column:
    """Array of exact interpolated quantiles, one per probability."""
    return F.percentile(col_of(c), F.array(*[F.lit(float(p)) for p in probs]))


def approx_quantiles(c: str | Column, probs: Sequence[float], accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantiles with rank error at most n/accuracy."""
    return F.percentile_approx(col_of(c), F.array(*[F.lit(float(p)) for p in probs]), accuracy)


def sample_skewness(c: str | Column) -> Column:
    """Adjusted Fisher-Pearson skewness: g1 * sqrt(n(n-1)) / (n-2).

    Null below three values and 0 for a constant column.
    """
    c = col_of(c)
    n = F.count(c).cast("double")
    g1 = F.skewness(c)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.stddev_pop(c) == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r over rows where both are non-null; null for a constant side or under two rows."""
    x, y = col_of(x), col_of(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
