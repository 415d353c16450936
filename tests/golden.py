"""Small hand-made warehouse inputs with known results.

All names, ids and amounts here are made up for the tests.  Dates are in
2026 and times UTC.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from emporium import schemas


def ts(month: int, day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, minute, tzinfo=dt.timezone.utc)


LOAD = ts(3, 1)


def customers(spark, de_country="DE"):
    rows = [
        ("K1", "Ida Park", "ida@example.com", "br", "Recife", LOAD, ts(4, 1), LOAD),
        ("K1", " Ida Park ", " IDA@Example.com ", "br", " Natal ", LOAD, ts(4, 5), LOAD),
        ("K2", "Jo Reyes", "jo@example.com", "US", "Reno", LOAD, ts(4, 1), LOAD),
        ("K3", "Kim Ito", "kim@example.com", "AR", "Salta", LOAD, ts(4, 1), LOAD),
        ("K4", "Lou Berg", "lou@example.com", de_country, "Bonn", LOAD, ts(4, 1), LOAD),
        ("K5", "Max Roy", "max@example.com", "US", "Waco", LOAD, ts(4, 1), LOAD),
    ]
    return spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)


def products(spark):
    rows = [("G1", " Lamp ", " Home ", D("100.00"), LOAD, LOAD),
            ("G2", "Pen", "office", D("4.00"), LOAD, LOAD)]
    return spark.createDataFrame(rows, schemas.RAW_PRODUCTS)


def _order(oid, cust, prod, ordered, qty, price, disc, status, updated, ingested=LOAD):
    return (oid, cust, prod, ordered, qty, D(price), D(disc), status, updated, ingested)


def orders(spark):
    rows = [
        _order("N1", "K1", "G1", ts(4, 1, 10), 10, "100.00", "0.00", "cancelled", ts(4, 1, 11)),
        _order("N1", "K1", "G1", ts(4, 1, 10), 10, "100.00", "0.00", "completed", ts(4, 2, 11)),
        _order("N2", "K2", "G1", ts(4, 2, 23, 30), 3, "100.00", "0.00", "completed", ts(4, 3, 1)),
        _order("N3", "K5", "G1", ts(4, 4, 9), 4, "100.00", "100.00", "completed", ts(4, 4, 10)),
        _order("N4", "K3", "G2", ts(4, 4, 12), 1, "4.00", "10.00", "completed", ts(4, 4, 13)),
        _order("N5", "K4", "G1", ts(4, 8, 8), 2, "100.00", "5.00", "refunded", ts(4, 9, 8)),
    ]
    return spark.createDataFrame(rows, schemas.RAW_ORDERS)


def second_batch(spark):
    """Order feed rows of a second load (columns of the feed, no load stamp)."""
    n3 = dict(customer="K5", product="G1", ordered=ts(4, 4, 9), qty=4, price=D("100.00"), disc=D("100.00"))
    rows = [
        ("N5", "K4", "G1", ts(4, 8, 8), 2, D("100.00"), D("5.00"), "completed", ts(4, 9, 8)),
        ("N2", "K2", "G1", ts(4, 2, 23, 30), 3, D("100.00"), D("0.00"), "refunded", ts(4, 10)),
        ("N6", n3["customer"], n3["product"], n3["ordered"], n3["qty"], n3["price"], n3["disc"], "completed", ts(4, 9, 8)),
        ("N7", n3["customer"], n3["product"], n3["ordered"], n3["qty"], n3["price"], n3["disc"], "completed", ts(4, 5)),
    ]
    return spark.createDataFrame(rows, schemas.feed_schema("raw_orders"))


def events(spark, stray_customer="K9"):
    def e(eid, cust, sess, name, when, src):
        return (eid, cust, sess, name, when, src, when)
    rows = [
        e("E1", "K1", "V1", "Page_View", ts(4, 1, 10), "Organic"),
        e("E2", "K1", "V1", "product_view", ts(4, 1, 10, 5), "direct"),
        e("E3", "K1", "V1", "add_to_cart", ts(4, 1, 10, 5), "organic"),
        e("E4", "K1", "V1", "add_to_cart", ts(4, 1, 10, 9), "organic"),
        e("E5", "K2", "V2", "checkout_started", ts(4, 2, 23, 20), "email"),
        e("E6", "K2", "V2", "checkout_started", ts(4, 2, 23, 25), "email"),
        e("E7", "K2", "V2", "purchase", ts(4, 2, 23, 30), "email"),
        e("E8", stray_customer, "V3", "checkout_started", ts(4, 3, 8), "EMAIL"),
    ]
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def regions(spark):
    rows = [("BR", "Latin America"), ("AR", "Latin America"), ("US", "North America")]
    return spark.createDataFrame(rows, schemas.COUNTRY_REGIONS)


def write_folder(spark, folder, **overrides):
    """Write the golden raw tables as ``{folder}/{name}.parquet``."""
    tables = {
        "raw_customers": customers(spark, overrides.get("country", "DE")),
        "raw_products": products(spark),
        "raw_orders": orders(spark),
        "raw_events": events(spark, overrides.get("stray", "K9")),
        "country_regions": regions(spark),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder
