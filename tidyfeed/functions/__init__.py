"""Column expressions built only from Spark's built-in functions, so they stay in generated code."""

from tidyfeed.functions.cleaning import (
    date_layout,
    is_blank,
    money_text,
    normalize_status,
    parse_money,
    parse_order_date,
    price_readable,
)

__all__ = [
    "date_layout",
    "is_blank",
    "money_text",
    "normalize_status",
    "parse_money",
    "parse_order_date",
    "price_readable",
]
