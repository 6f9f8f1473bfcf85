"""Column expressions shared by every job. All run inside Spark's generated code."""

from barforge.functions.codes import exchange_of, is_six_digits, pad_code
from barforge.functions.dates import (
    parse_bar_date,
    parse_list_date,
    parse_listing_date,
    parse_quote_list_date,
    parse_vendor_date,
)
from barforge.functions.numbers import nan_to_null, parse_decimal, is_bad_number

__all__ = [
    "exchange_of", "is_six_digits", "pad_code", "parse_bar_date", "parse_list_date",
    "parse_listing_date", "parse_quote_list_date", "parse_vendor_date",
    "nan_to_null", "parse_decimal", "is_bad_number",
]
