"""Small feeds made up for the tests: nine order rows and five customer rows."""

import datetime as dt

from tidyfeed import schemas

T = dt.datetime


def sample_orders(spark):
    """Order 101 has a later copy; 104 lacks a quantity, 105 a price, 106 a customer; 39 is unknown."""
    rows = [
        (101, 31, "LAMP-4410", 3, "$8.40", "pending", "17-Aug-2023", T(2023, 8, 17, 6), 1),
        (102, 31, "MUG-0093", 5, "6.00", "Returned", "2023-09-30", T(2023, 9, 30, 21), 1),
        (103, 32, "DESK-0007", 1, "$2,150.75", "COMPLETED", "10/21/2023", T(2023, 10, 21, 15), 1),
        (104, 33, "CHAIR-118", None, "$75.00", " shipped ", "3-Nov-2023", T(2023, 11, 3, 4), 1),
        (106, None, "ROPE-1500", 4, "$11.25", "completed", "12/1/2023", T(2023, 12, 1, 13), 1),
        (101, 31, "LAMP-4410", 3, "$8.40", "shipped", "17-Aug-2023", T(2023, 8, 19, 18), 2),
        (105, 33, "SOFA-0002", 2, None, "pending", "2023-11-9", T(2023, 11, 9, 10), 2),
        (107, 34, "VASE-0310", 2, " 30.10 ", None, "24-Dec-2023", T(2023, 12, 24, 23), 2),
        (108, 39, "TILE-0801", 10, "1.05", "completed", "2023-12-28", T(2023, 12, 28, 2), 2),
    ]
    return spark.createDataFrame(rows, schemas.RAW_ORDERS)


def sample_customers(spark):
    d = dt.date
    rows = [
        (31, "Noor Halim", "noor@shop.example", d(2022, 7, 4), 1, ("Quill Bay", "OR", "97001"), ["b2b", "loyalty"], 3),
        (32, "Ida Brandt", "ida@shop.example", d(2022, 11, 19), 1, ("Fernmoor", "VT", None), ["student"], 3),
        (33, "Sol Okafor", None, d(2023, 2, 8), 1, None, None, 3),
        (34, "Teo Marsh", "teo@shop.example", d(2023, 5, 27), 1, ("Low Harbor", "ME", "04001"), ["loyalty", "student"], 4),
        (32, "Ida Brandt", "ida.b@shop.example", d(2022, 11, 19), 2, ("Dunholt", "VT", "05001"), ["b2b"], 4),
    ]
    return spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)
