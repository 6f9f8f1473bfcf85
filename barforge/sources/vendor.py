"""Landed vendor bar responses normalised to the stored bar schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions import is_bad_number, pad_code, parse_decimal, parse_vendor_date
from barforge.functions.dates import iso
from barforge.schema import BAR_VALUES, VENDOR_FIELDS, require_columns

VENDOR_COLUMNS = ["fetch_id", "code", "trade_day", *VENDOR_FIELDS.values()]


def normalize_vendor_bars(vendor: DataFrame) -> DataFrame:
    """One bar per landed row: padded code, parsed date, numbers as doubles.

    Vendor fields that are absent from the input become null columns; text
    that is not a plain decimal (``-``, ``--``, ``nan``, ``None``,
    full-width digits) becomes null. ``fetch_id`` is carried.
    """
    require_columns(vendor, ["fetch_id", "code", "trade_day"], "vendor bar normalisation")
    values = []
    for bar_col, vendor_col in VENDOR_FIELDS.items():
        src = parse_decimal(F.col(vendor_col)) if vendor_col in vendor.columns \
            else F.lit(None).cast("double")
        values.append(src.alias(bar_col))
    return vendor.select("fetch_id", pad_code("code").alias("code"),
                         parse_vendor_date("trade_day").alias("date"), *values)


def as_stored_bars(normalized: DataFrame) -> DataFrame:
    """Normalised vendor bars in the 12-column stored layout (date as text)."""
    return normalized.select("code", iso(F.col("date")).alias("date"), *BAR_VALUES)


def row_problem(start: str = "start_date", end: str = "end_date") -> F.Column:
    """First problem of a landed row: bad_date, outside_window or bad_number."""
    day = parse_vendor_date("trade_day")
    bad_number = None
    for vendor_col in VENDOR_FIELDS.values():
        b = is_bad_number(vendor_col)
        bad_number = b if bad_number is None else bad_number | b
    return (F.when(day.isNull(), "bad_date")
            .when((day < F.col(start)) | (day > F.col(end)), "outside_window")
            .when(bad_number, "bad_number"))
