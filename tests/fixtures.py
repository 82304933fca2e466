"""Small hand-built tables for edge cases.

All names, ids and addresses here are made up for the tests.  The report date
is 2024-03-15 and the default targets apply.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

AS_OF = dt.date(2024, 3, 15)

LINE_SCHEMA = (
    "sales_code bigint, date timestamp_ntz, store_id string, product_id string, quantity int, "
    "loaded_at timestamp_ntz"
)
STORE_SCHEMA = "store_id string, store_name string"
PRODUCT_SCHEMA = "product_id string, product_name string, unit_price decimal(18,2)"
RECIPIENT_SCHEMA = "store_id string, manager string, email string"
TARGET_SCHEMA = "period string, kpi string, target decimal(18,2)"

STORES = [
    ("S01", "North Gate"),
    ("S02", "Harbor & Pier"),
    ("S03", "Old Mill"),
    ("S04", "Quiet Corner"),
    ("S05", "Große Straße"),
    ("S06", "Sample Room"),
    ("S07", "Pop Up A/B"),
]

PRODUCTS = [
    ("P1", "Coat", Decimal("250.00")),
    ("P2", "Scarf", Decimal("100.00")),
    ("P3", "Boots", Decimal("400.00")),
    ("P4", "Belt", Decimal("50.00")),
    ("P5", "Swatch", None),
]


def ts(day: str, time: str = "00:00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{time}")


def _line(code, day, store, product, qty, loaded=None):
    date = ts(day) if day else None
    if loaded is None:
        loaded = (ts(day) if day else ts("2024-03-15")) + dt.timedelta(days=1, hours=2)
    return (code, date, store, product, qty, loaded)


LINES = [
    _line(1, "2024-03-15", "S01", "P1", 1),
    _line(1, "2024-03-15", "S01", "P2", 3),
    _line(2, "2024-03-15", "S01", "P3", 1),
    _line(2, "2024-03-15", "S01", "P4", 1),
    _line(3, "2024-02-29", "S01", "P1", 1),
    _line(4, "2024-03-01", "S01", "P2", -1),
    _line(5, "2024-03-16", "S01", "P3", 9),
    _line(6, "2024-03-15", "S02", "P1", 2),
    _line(7, "2024-03-15", "S02", "P9", 1),
    _line(8, "2024-01-01", "S03", "P3", 2),
    _line(9, "2023-12-31", "S03", "P3", 5),
    _line(10, "2024-03-15", "S05", "P2", 5),
    _line(11, "2024-03-15", "S06", "P5", 1),
    _line(12, "2024-03-15", "S07", "P9", 1),
    _line(13, "2024-03-15", "S99", "P1", 1),
    _line(14, "2024-03-15", None, "P1", 1),
]

RECIPIENTS = [
    ("S01", "Alex North", "email+alex@address.example"),
    ("S02", "Sam", "sam@example.org"),
    ("S03", "Robin van Dale", "email+robin@address.example"),
    ("S04", "Kai Stone", "email+kai@address.example"),
    ("S05", "Noor Field", "email+noor@address.example"),
    ("S07", "Jo Park", "email+jo@address.example"),
    ("BOARD", "Board Office", "email+board@address.example"),
]

TARGETS = [
    ("daily", "revenue", Decimal("1000.00")),
    ("daily", "distinct_products", Decimal("4.00")),
    ("daily", "avg_ticket", Decimal("500.00")),
    ("ytd", "revenue", Decimal("1650000.00")),
    ("ytd", "distinct_products", Decimal("120.00")),
    ("ytd", "avg_ticket", Decimal("500.00")),
]

# period, store_id, revenue, distinct_products, distinct_sales, avg_ticket
EXPECTED_PERIOD_KPIS = [
    ("daily", "S01", Decimal("1000.00"), 4, 2, 500.0),
    ("daily", "S02", Decimal("500.00"), 2, 2, 250.0),
    ("daily", "S05", Decimal("500.00"), 1, 1, 500.0),
    ("daily", "S06", Decimal("0.00"), 1, 1, 0.0),
    ("daily", "S99", Decimal("250.00"), 1, 1, 250.0),
    ("ytd", "S01", Decimal("1150.00"), 4, 4, 287.5),
    ("ytd", "S02", Decimal("500.00"), 2, 2, 250.0),
    ("ytd", "S03", Decimal("800.00"), 1, 1, 800.0),
    ("ytd", "S05", Decimal("500.00"), 1, 1, 500.0),
    ("ytd", "S06", Decimal("0.00"), 1, 1, 0.0),
    ("ytd", "S99", Decimal("250.00"), 1, 1, 250.0),
]


class Edge:
    """The edge tables as DataFrames, with optional replacements."""

    def __init__(self, spark: SparkSession, lines=None, products=None, stores=None, recipients=None, targets=None):
        self.receipt_lines: DataFrame = spark.createDataFrame(lines if lines is not None else LINES, LINE_SCHEMA)
        self.products: DataFrame = spark.createDataFrame(products if products is not None else PRODUCTS,
                                                         PRODUCT_SCHEMA)
        self.stores: DataFrame = spark.createDataFrame(stores if stores is not None else STORES, STORE_SCHEMA)
        self.recipients: DataFrame = spark.createDataFrame(
            recipients if recipients is not None else RECIPIENTS, RECIPIENT_SCHEMA
        )
        self.targets: DataFrame = spark.createDataFrame(targets if targets is not None else TARGETS, TARGET_SCHEMA)
