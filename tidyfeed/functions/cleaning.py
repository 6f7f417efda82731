"""Parsing and normalisation of the text fields of the orders feed.

All functions map ``Column -> Column`` and use built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters removed from money text before it is read: dollar signs, grouping commas and pipes.
MONEY_STRIP = r"[$,|]"
# What remains must be a plain decimal number with an optional leading minus.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# Accepted order-date layouts, tried in this order: day-Mon-year, year-month-day,
# month/day/year (month first). Day and month take one or two digits; the year four.
DAY_MON_YEAR = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"
YEAR_MONTH_DAY = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
MONTH_DAY_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

# Spark date patterns for the three layouts; month abbreviations are read without regard to case
# and impossible dates (31-Feb) give NULL.
LAYOUT_PATTERNS = ("d-MMM-yyyy", "yyyy-M-d", "M/d/yyyy")

LAYOUT_NAMES = ("day-mon-year", "year-month-day", "month/day/year")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: ColumnOrName, strip_pattern: str = MONEY_STRIP) -> Column:
    """Money text with outer spaces and every currency sign, comma and pipe removed."""
    return F.regexp_replace(F.trim(_col(c)), strip_pattern, "")


def price_readable(c: ColumnOrName, strip_pattern: str = MONEY_STRIP) -> Column:
    """True when the text reads as a number under the money rule; NULL for NULL text."""
    return money_text(c, strip_pattern).rlike(DECIMAL_TEXT)


def parse_money(c: ColumnOrName, strip_pattern: str = MONEY_STRIP) -> Column:
    """The money text as a double, or NULL when it is missing or unreadable ('n/a', '', 'TBD')."""
    text = money_text(c, strip_pattern)
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def normalize_status(c: ColumnOrName, blank_as_null: bool = False) -> Column:
    """Lower-cased status without outer spaces; NULL becomes 'unknown'.

    A status of only spaces becomes '' unless ``blank_as_null`` is set, in which case it is
    'unknown' as well.
    """
    text = F.lower(F.trim(_col(c)))
    if blank_as_null:
        text = F.nullif(text, F.lit(""))
    return F.coalesce(text, F.lit("unknown"))


def _layout_dates(c: ColumnOrName) -> list[Column]:
    """The date each layout reads from the whole text, or NULL when the layout does not fit.

    The regular expressions pin the shape (whole text, digit counts); the date patterns then
    read the value strictly.
    """
    text = _col(c)
    shapes = (DAY_MON_YEAR, YEAR_MONTH_DAY, MONTH_DAY_YEAR)
    return [F.when(text.rlike(shape), F.try_to_date(text, pattern)) for shape, pattern in zip(shapes, LAYOUT_PATTERNS)]


def parse_order_date(c: ColumnOrName) -> Column:
    """The first accepted layout that reads the whole text as a real date, else NULL.

    Impossible dates such as ``31-Feb-2024`` and junk such as ``TBD`` give NULL.
    """
    return F.coalesce(*_layout_dates(c))


def date_layout(c: ColumnOrName) -> Column:
    """Name of the first layout that reads the text as a valid date; 'unparsed' or 'missing'."""
    text = _col(c)
    dates = _layout_dates(text)
    expr = F.when(text.isNull(), F.lit("missing"))
    for name, parsed in zip(LAYOUT_NAMES, dates):
        expr = expr.when(parsed.isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("unparsed"))


def is_blank(c: ColumnOrName) -> Column:
    """True for text that is empty or only spaces; NULL for NULL."""
    return F.trim(_col(c)) == F.lit("")
