"""Numeric coercion of vendor text and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barforge.functions.dates import strip_edges

# A plain decimal: optional sign, ASCII digits, optional fraction.
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same between Unicode white space, as a group.
SPACED_DECIMAL = r"(?U)\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\z"
# Vendor markers for an absent number.
MISSING_MARKERS = ["", "-"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so ordering, thresholds and counts treat it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_decimal(c: Column | str) -> Column:
    """Text to double; anything but a plain ASCII decimal becomes null.

    A bare cast would accept ``nan``, ``Infinity`` and exponents, so the text
    is checked against the decimal pattern first. The expression is kept short: rows
    have ten such fields, and the JVM compiles no method of more than 8,000 bytes.
    """
    raw = _col(c)
    # Most values are already plain decimals; only the rest pay for stripping.
    plain = F.when(raw.rlike(DECIMAL), raw).otherwise(F.regexp_extract(raw, SPACED_DECIMAL, 1))
    return plain.try_cast("double")


def is_bad_number(c: Column | str) -> Column:
    """True for present text that is not a decimal; ``''`` and ``'-'`` count as absent."""
    raw = _col(c)
    s = strip_edges(raw)
    return (F.when(raw.isNull() | raw.rlike(DECIMAL), F.lit(False))
            .otherwise(~s.isin(*MISSING_MARKERS) & ~s.rlike(DECIMAL)))
