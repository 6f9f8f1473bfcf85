"""Date parsing for the formats the vendors and stored files use.

Every parser is total: text that is not a real calendar date in an accepted
format gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing Unicode white space (ASCII, tab, no-break, ideographic).
EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keep inner spaces."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def _try(c: Column, fmt: str) -> Column:
    return F.try_to_date(c, fmt)


def parse_bar_date(c: Column | str) -> Column:
    """Stored bar dates: ``yyyy-M-d`` (month and day may be unpadded)."""
    return _try(_col(c), "yyyy-M-d")


def parse_vendor_date(c: Column | str) -> Column:
    """Vendor trade days: ``yyyy-M-d`` or ``yyyy/M/d``, surrounding space ignored."""
    raw = _col(c)
    s = strip_edges(raw)
    # Evaluated left to right: clean values never reach the stripping.
    return F.coalesce(_try(raw, "yyyy-M-d"), _try(raw, "yyyy/M/d"),
                      _try(s, "yyyy-M-d"), _try(s, "yyyy/M/d"))


def _eight_digits(s: Column) -> Column:
    return s.rlike("^[0-9]{8}$")


def parse_list_date(c: Column | str) -> Column:
    """Raw master listing dates.

    ``''``, ``'-'`` and ``'0'`` are missing; eight ASCII digits read as
    ``yyyyMMdd``; otherwise ``yyyy-M-d`` or ``yyyy/M/d``.
    """
    s = strip_edges(c)
    return (F.when(s.isin("", "-", "0"), F.lit(None).cast("date"))
            .when(_eight_digits(s), _try(s, "yyyyMMdd"))
            .otherwise(F.coalesce(_try(s, "yyyy-M-d"), _try(s, "yyyy/M/d"))))


def parse_quote_list_date(c: Column | str) -> Column:
    """Quote-list ``f26`` values: missing markers null, ``yyyyMMdd``, else ``yyyy-M-d``."""
    s = _col(c)
    return (F.when(s.isNull() | s.isin("", "-", "0"), F.lit(None).cast("date"))
            .when(_eight_digits(s), _try(s, "yyyyMMdd"))
            .otherwise(_try(s, "yyyy-M-d")))


def parse_listing_date(c: Column | str) -> Column:
    """Exchange listing dates: ``yyyy-M-d`` or ``yyyyMMdd``."""
    s = _col(c)
    return F.when(_eight_digits(s), _try(s, "yyyyMMdd")).otherwise(_try(s, "yyyy-M-d"))


def iso(c: Column) -> Column:
    """A date written as ``yyyy-MM-dd`` text."""
    return F.date_format(c, "yyyy-MM-dd")
