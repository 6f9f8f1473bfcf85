"""Security codes: zero padding and exchange inference from the code prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange by code prefix: Shanghai 60 and 68; Shenzhen 00 and 30;
# Beijing 4, 8 and 92. Anything else is UNKNOWN.
EXCHANGE_PREFIXES = {
    "SH": ["60", "68"],
    "SZ": ["00", "30"],
    "BJ": ["4", "8", "92"],
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c: Column | str) -> Column:
    """Left-pad with zeros to six characters; longer values stay untouched.

    ``lpad`` alone would truncate longer values, so it only applies to
    shorter ones. Padding twice gives the same result.
    """
    c = _col(c)
    return F.when(F.length(c) < 6, F.lpad(c, 6, "0")).otherwise(c)


def exchange_of(code: Column | str) -> Column:
    """Exchange of a raw code, judged on its padded form; null gives UNKNOWN."""
    padded = pad_code(code)
    expr = None
    for exchange, prefixes in EXCHANGE_PREFIXES.items():
        cond = None
        for prefix in prefixes:
            hit = padded.startswith(prefix)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, exchange) if expr is None else expr.when(cond, exchange)
    return F.coalesce(expr.otherwise("UNKNOWN"), F.lit("UNKNOWN"))


def is_six_digits(code: Column | str) -> Column:
    """True when the code is exactly six ASCII digits; null codes are False."""
    return F.coalesce(_col(code).rlike(r"\A[0-9]{6}\z"), F.lit(False))
