"""Aggregate and scalar expressions for the correlation statistics.

The coefficients are written with the ``regr_*`` moment aggregates, which
Spark computes with partial (map-side) aggregation and a numerically stable
merge. Degenerate groups give NULL instead of NaN or an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num), _col(den))


def clamp_unit(c: Column) -> Column:
    """Clamp a coefficient to [-1, 1], removing floating-point overshoot."""
    return F.when(c.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c)))


def varies(squares: Column, n: Column, mean: Column) -> Column:
    """Whether a sum of squared deviations is more than rounding noise around the mean."""
    return squares > n * F.pow(F.lit(1e-10) * mean, F.lit(2))


def pearson_r(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over the rows where both values are non-NULL.

    NULL for fewer than two pairs or a variable that is constant but for
    rounding noise.
    """
    x, y = _col(x), _col(y)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    den = F.sqrt(sxx * syy)
    n = F.regr_count(y, x)
    spread = varies(sxx, n, F.regr_avgx(y, x)) & varies(syy, n, F.regr_avgy(y, x))
    r = F.when((n >= 2) & spread, sxy / den)
    return clamp_unit(r)


def pair_count(x: Column | str, y: Column | str) -> Column:
    """Number of rows where both values are non-NULL."""
    return F.regr_count(_col(y), _col(x))
