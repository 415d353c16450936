"""Audits on small made-up tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from emporium import schemas
from emporium.plans import audits, bronze, orders_analytics, silver
from tests import golden
from tests.golden import LOAD, ts


def test_feed_replays(spark):
    raw = {"raw_customers": golden.customers(spark), "raw_products": golden.products(spark),
           "raw_orders": golden.orders(spark), "raw_events": golden.events(spark)}
    batch = golden.second_batch(spark)
    feeds = {"customer_feed": raw["raw_customers"].drop("ingested_at"), "order_feed": batch.union(batch),
             "product_feed": spark.createDataFrame([], schemas.feed_schema("raw_products")), "event_feed": raw["raw_events"]}
    got = {r.feed: tuple(r)[1:] for r in audits.feed_replay_report(raw, feeds).collect()}
    assert got == {
        "customer_feed": (6, 6, 0, 0, 5, 1),  # the first version of K1 is outdated
        "product_feed": (0, 0, 0, 0, 0, 0),
        "order_feed": (8, 0, 2, 4, 2, 0),  # N5 contradicts its stored status; N7 is older than the newest order
        "event_feed": (8, 8, 0, 0, None, None),
    }


def test_refund_lags(spark):
    def order(oid, product, *versions):
        return [golden._order(oid, "K1", product, ts(4, 1), 1, "9.00", "0.00", s, when) for s, when in versions]

    rows = [*order("A", "G1", ("completed", ts(4, 1)), ("refunded", ts(4, 3)), ("refunded", ts(4, 9))),
            *order("B", "G1", ("completed", ts(4, 1)), ("refunded", ts(4, 2))),
            *order("C", "G1", ("completed", ts(4, 1)), ("refunded", ts(4, 5))),
            *order("D", "G1", ("refunded", ts(4, 1)), ("completed", ts(4, 2))),
            *order("E", "G9", ("completed", ts(4, 1)), ("refunded", ts(4, 1, 12)))]
    catalogue = orders_analytics.latest_product_versions(golden.products(spark))
    got = audits.refund_lag_by_category(spark.createDataFrame(rows, schemas.RAW_ORDERS), catalogue).collect()
    assert sorted(map(tuple, got)) == [("home", 3, 2.0, 4.0, 4.0), ("unknown", 1, 0.5, 0.5, 0.5)]


def test_price_audit_uses_the_price_valid_at_order_time(spark):
    # The second price begins at the very instant of order N2.
    rows = [("G1", "Lamp", "home", D("90.00"), LOAD, LOAD), ("G1", "Lamp", "home", D("110.00"), ts(4, 2, 23, 30), LOAD)]
    fact = silver.fct_orders(bronze.bronze_orders(golden.orders(spark)))
    got = audits.order_price_audit(fact, spark.createDataFrame(rows, schemas.RAW_PRODUCTS)).collect()
    assert sorted(map(tuple, got)) == [("G1", 3, 0, 1, 2, D("30.00")), ("G2", 1, 1, 0, 0, D("0.00"))]


def test_restatements(spark):
    def version(status, updated, loaded):
        return golden._order("N1", "K1", "G1", ts(4, 1, 10), 1, "100.00", "0.00", status, updated, loaded)

    rows = [version("completed", ts(4, 1, 11), ts(4, 2)), version("refunded", ts(4, 3), ts(4, 4)),
            version("completed", ts(4, 2), ts(4, 6))]  # late, and older than what is known
    got = audits.revenue_restatements(spark.createDataFrame(rows, schemas.RAW_ORDERS)).collect()
    day = [dt.date(2026, 4, d) for d in range(1, 5)]
    assert sorted(map(tuple, got)) == [(day[0], day[1], 0, 1, D("0.00"), D("100.00")),
                                       (day[0], day[3], 1, 0, D("100.00"), D("0.00"))]


def test_large_baskets_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(orders_analytics, "BASKET_BLOCK", 2)
    products = [f"P{i}" for i in range(9)]
    rows = [("K1", dt.date(2026, 4, 1), p, True) for p in products] + [("K2", dt.date(2026, 4, 1), p, True) for p in ("P8", "P0", "P0")]
    fact = spark.createDataFrame(rows, "customer_id string, order_date date, product_id string, is_completed boolean")
    got = {(r.product_a, r.product_b): r.baskets for r in orders_analytics.product_copurchase_pairs(fact, 1).collect()}
    assert got == {(a, b): 2 if (a, b) == ("P0", "P8") else 1 for a in products for b in products if a < b}
