"""Column functions: text cleaning, strict number and time parsing, order JSON."""

from .numbers import parse_decimal, parse_integer
from .order_json import (
    ORDER_FIELDS,
    ORDER_LINE_TYPE,
    ORDER_LINES_TYPE,
    decode_orders,
    encode_order,
    order_lines_as_written,
    order_reason,
)
from .text import clean_industries, is_blank, split_industries, strip_spaces
from .times import iso_utc, parse_order_timestamp, utc_date, utc_midnight

__all__ = [
    "ORDER_FIELDS",
    "ORDER_LINE_TYPE",
    "ORDER_LINES_TYPE",
    "clean_industries",
    "decode_orders",
    "encode_order",
    "is_blank",
    "iso_utc",
    "order_lines_as_written",
    "order_reason",
    "parse_decimal",
    "parse_integer",
    "parse_order_timestamp",
    "split_industries",
    "strip_spaces",
    "utc_date",
    "utc_midnight",
]
