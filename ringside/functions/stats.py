"""Statistics expressions that stay inside whole-stage code generation.

Slopes are assembled from integer moment sums so that running (prefix)
versions can be computed from per-day partial sums; see ``ringside.operators.history``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slope_from_moments(n: Column, sx: Column, sxx: Column, sy: Column, sxy: Column) -> Column:
    """Least-squares slope of y on x from n, sum x, sum x^2, sum y and sum xy.

    Null when the x values do not vary (the denominator is 0).
    """
    n, sx, sxx, sy, sxy = (c.cast("double") for c in (n, sx, sxx, sy, sxy))
    return F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx)


def guarded_corr(y: Column | str, x: Column | str) -> Column:
    """Pearson r over complete pairs; null if either side is constant or n < 2.

    ``corr`` raises on constant input under ANSI mode, so it is rebuilt from
    the regression aggregates, which skip pairs with a null on either side.
    """
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def round_trend(value: Column, rnd: Column) -> Column:
    """Within-bout trend of a measure on round number (an aggregate).

    The least-squares slope over rounds with a value; a single such round
    gives value / 2; no such round gives null.
    """
    n = F.count(value)
    return (F.when(n == 1, F.sum(value).cast("double") / 2)
            .when(n > 1, F.regr_slope(value.cast("double"), F.when(value.isNotNull(), rnd).cast("double"))))
