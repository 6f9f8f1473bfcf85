"""Row-position windows over one symbol's bars.

Periods count rows, never calendar days, so every frame is ``rowsBetween``.
All specs share ``partitionBy(code).orderBy(date)``; Spark evaluates them in
one sort of each code partition.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series(key: str = "code", order: str = "date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "code", order: str = "date") -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return series(key, order).rowsBetween(-(n - 1), 0)


def ratio_change(x: str, n: int, key: str = "code") -> Column:
    """``x[i] / x[i-n] - 1``; null on a missing row, a null or a zero divisor."""
    return F.try_divide(F.col(x), F.lag(x, n).over(series(key))) - 1


def full_mean(x: str, n: int, key: str = "code") -> Column:
    """Mean of the last ``n`` values, null unless all ``n`` exist and are non-null."""
    w = trailing(n, key)
    return F.when(F.count(x).over(w) == n, F.avg(x).over(w))


def full_stddev(x: Column | str, n: int, key: str = "code") -> Column:
    """Sample standard deviation of the last ``n`` values, all required."""
    w = trailing(n, key)
    return F.when(F.count(x).over(w) == n, F.stddev_samp(x).over(w))
