import datetime as dt

from pyspark.sql import functions as F

from tidyfeed.functions.cleaning import date_layout, normalize_status, parse_money, parse_order_date, price_readable


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_parse_money_styles_and_junk(spark):
    values = ["$1,234.50", "1234.50", "  1234.50 ", "$1234.50", "1,234.50", "$1,234", "-$50.00", "1|5",
              "n/a", "$", "   ", "", "TBD", "€18.40", "--", None, "1e5", "NaN"]
    got = [r[0] for r in one_column(spark, values).select(parse_money("v")).collect()]
    assert got == [1234.5, 1234.5, 1234.5, 1234.5, 1234.5, 1234.0, -50.0, 15.0,
                   None, None, None, None, None, None, None, None, None, None]
    readable = [r[0] for r in one_column(spark, ["n/a", "$3", None]).select(price_readable("v")).collect()]
    assert readable == [False, True, None]


def test_parse_order_date_layouts(spark):
    values = ["05-Jan-2024", "5-jan-2024", "05-JAN-2024", "2024-01-05", "2024-1-5", "01/05/2024", "1/5/2024",
              "9-Aug-2021", "2021-8-9", "8/9/2021", "31-Feb-2024", "13/32/2024", "13/01/2021", "TBD", "", None,
              " 2024-01-05", "05-Jan-24"]
    got = [r[0] for r in one_column(spark, values).select(parse_order_date("v")).collect()]
    jan5, aug9 = dt.date(2024, 1, 5), dt.date(2021, 8, 9)
    assert got == [jan5] * 7 + [aug9] * 3 + [None] * 8


def test_date_layout_classes(spark):
    values = ["05-Jan-2024", "05-JAN-2024", "2024-01-05", "01/05/2024", "31-Feb-2024", None]
    got = [r[0] for r in one_column(spark, values).select(date_layout("v")).collect()]
    assert got == ["day-mon-year", "day-mon-year", "year-month-day", "month/day/year", "unparsed", "missing"]


def test_normalize_status(spark):
    values = ["Completed", " Pending ", "SHIPPED", "   ", None]
    df = one_column(spark, values)
    assert [r[0] for r in df.select(normalize_status("v")).collect()] == ["completed", "pending", "shipped", "", "unknown"]
    assert [r[0] for r in df.select(normalize_status(F.col("v"), blank_as_null=True)).collect()][3:] == ["unknown", "unknown"]
