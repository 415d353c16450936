"""A new warehouse: typed tables before the first row, lasting views, landed files, published models and profiles."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from emporium import queries, schemas
from emporium.operators.upsert import new_keys_only
from emporium.plans import bronze
from emporium.plans.landing import LOADED_FILES, QUARANTINE, load_landed
from emporium.plans.profile import column_profile
from emporium.plans.setup import set_up
from emporium.sources.warehouse import Warehouse
from tests import golden

AT = dt.datetime(2026, 6, 1, 2, tzinfo=dt.timezone.utc)
MODELS = {"bronze_customers": (bronze.bronze_customers, "raw_customers"), "bronze_products": (bronze.bronze_products, "raw_products"),
          "bronze_orders": (bronze.bronze_orders, "raw_orders"), "bronze_events": (bronze.bronze_events, "raw_events")}


def load(wh, attempt, **tables):
    for name, rows in tables.items():
        wh.write_segment(name, attempt, rows)
    wh.commit(attempt, {})


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_views_show_later_loads_and_keep_warehouses_apart(spark, tmp_path):
    wh, other = (Warehouse(spark, str(tmp_path / n), catalog_prefix=f"setup_{n}_") for n in ("one", "two"))
    names, others = set_up(wh), set_up(other)
    assert len(names) == 9 and all(spark.table(n).count() == 0 for n in [*names.values(), *others.values()])
    for table, schema in schemas.RAW_SCHEMAS.items():
        assert [(f.name, f.dataType) for f in spark.table(names["raw", table]).schema] == [(f.name, f.dataType) for f in schema]
    load(wh, wh.new_attempt("first"), raw_orders=golden.orders(spark), raw_events=golden.events(spark),
         raw_customers=golden.customers(spark), raw_products=golden.products(spark))
    wh.write_segment("raw_orders", wh.new_attempt("never committed"), golden.orders(spark))
    assert set_up(wh) == names
    session = spark.newSession()
    for view, (model, raw) in MODELS.items():
        assert session.table(names["raw", raw]).count() == getattr(golden, raw[4:])(spark).count()
        found, expected = session.table(names["bronze", view]), model(getattr(golden, raw[4:])(spark))
        assert found.columns == expected.columns and [f.dataType for f in found.schema] == [f.dataType for f in expected.schema]
        assert rows(found) == rows(expected)
        assert session.table(others["bronze", view]).count() == 0
    load(wh, wh.new_attempt("second"), raw_products=golden.products(spark))
    assert session.table(names["bronze", "bronze_products"]).count() == 4


def test_bronze_views_equal_the_models_on_given_tables(spark, odd, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), base=odd, catalog_prefix="setup_odd_")
    names = set_up(wh)
    for view, (model, raw) in MODELS.items():
        assert rows(spark.table(names["bronze", view])) == rows(model(wh.read_raw(raw, schemas.RAW_SCHEMAS[raw])))


def land(zone, feed, month, records, last="# cut off"):
    folder = zone / feed / f"landing_month={month}"
    folder.mkdir(parents=True)
    (folder / "part.txt").write_text("\n".join([*map(json.dumps, records), last, ""]))


def order(oid, updated, **other):
    """A made-up order record as a source system would send it."""
    return {"order_id": oid, "customer_id": "K1", "product_id": "G1", "ordered_at": "2026-04-01T10:00:00.000001Z", "quantity": 1,
            "unit_price": 4.5, "discount_amount": 0, "status": "completed", "updated_at": updated} | other


def test_every_landed_file_is_loaded_once(spark, tmp_path):
    wh, zone = Warehouse(spark, str(tmp_path / "wh")), tmp_path / "zone"
    first, text = "2026-04-01T11:00:00.123456Z", " a\tb\nc\r\n  é "
    land(zone, "order_feed", "2026-04-01", [order("N1", first, status=text), order("N1", first, status="zzz"), order("N2", first, quantity=None)])
    seen = load_landed(wh, str(zone), AT).collect()
    assert [(r.landing_month, r.run_number, r.rows_read, r.rows_rejected, r.rows_loaded) for r in seen] == [(dt.date(2026, 4, 1), 1, 4, 2, 1)]
    stored = wh.read_raw("raw_orders", schemas.RAW_ORDERS)
    kept = stored.first()
    assert (kept.order_id, kept.status, kept.unit_price) == ("N1", text, D("4.50"))
    assert stored.selectExpr("unix_micros(updated_at) % 1000000").first()[0] == 123456
    assert {(r.reason, r.record[:9]) for r in wh.read_raw("landing_quarantine", QUARANTINE).collect()} == {
        ("unreadable", "# cut off"), ("null value", '{"order_i')}

    land(zone, "order_feed", "undated", [order("N3", None)])
    land(zone, "event_feed", "2026-05-01", [])
    # A run that stops before it commits leaves nothing behind.
    commit, wh.commit = wh.commit, lambda *_: (_ for _ in ()).throw(InterruptedError())
    with pytest.raises(InterruptedError):
        load_landed(wh, str(zone), AT)
    wh.commit = commit
    assert wh.read_raw("loaded_files", LOADED_FILES).count() == 1
    for _ in range(2):
        seen = {(r.feed, r.landing_month): tuple(r)[3:] for r in load_landed(wh, str(zone), AT).collect()}
        assert seen == {("order_feed", dt.date(2026, 4, 1)): (1, 4, 2, 1), ("order_feed", None): (2, 2, 2, 0),
                        ("event_feed", dt.date(2026, 5, 1)): (2, 1, 1, 0)}
    assert wh.read_raw("raw_orders", schemas.RAW_ORDERS).count() == 1


def test_an_append_does_not_shuffle_the_stored_table(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    batch = stored.where("order_id < 'O0000000100'")
    new = new_keys_only(batch, stored.where("order_id < 'O0000000050'").select("order_id", "updated_at"), ["order_id", "updated_at"])
    assert new.count() == batch.where("order_id >= 'O0000000050'").count()
    plan = new_keys_only(golden.orders(spark), stored, ["order_id", "updated_at"])._jdf.queryExecution().sparkPlan().toString()
    scan = next(i for i, line in enumerate(plan.splitlines()) if "FileScan" in line)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in "".join(plan.splitlines()[:scan])


def test_published_models_are_one_complete_table(spark, sf0001, tmp_path):
    for name in ("fct_orders", "fct_orders_incremental", "customer_revenue_mart", "marketing_funnel_mart"):
        wh = Warehouse(spark, str(tmp_path / name), base=sf0001)
        runs = [rows(getattr(queries, name)(spark, sf0001, warehouse=wh)) for _ in range(2)]
        table = "fct_orders" if name.startswith("fct") else name
        assert runs[0] and rows(wh.read_table(table)) == runs[1]
        assert name == "fct_orders_incremental" or runs[0] == runs[1]


def test_profile_of_a_small_table(spark):
    t = [dt.datetime(2026, 1, 1, 0, 0, 0, n, dt.timezone.utc) for n in (5, 6)]
    df = spark.createDataFrame([(10, "b", D("9.50"), t[0], None), (9, "a", D("10.00"), t[1], None), (10, " ", None, t[1], None),
                                (9, "B", D("-1.00"), t[0], None), (None, "é", D("9.50"), None, None), (2, "", None, None, None)],
                               "n int, s string, d decimal(12,2), t timestamp, none string")
    found = {r.column_name: tuple(r)[2:] for r in column_profile(df, "made_up").collect()}
    first, second = "2026-01-01 00:00:00.000005", "2026-01-01 00:00:00.000006"
    assert found == {
        "n": (6, 1, None, 3, "2", "10", "9", 2), "s": (6, 0, 2, 6, "", "é", "", 1), "d": (6, 2, None, 3, "-1.00", "10.00", "9.50", 2),
        "t": (6, 2, None, 2, first, second, first, 2), "none": (6, 6, 0, 0, None, None, None, 0)}
    assert {tuple(r)[2:] for r in column_profile(df.limit(0).select("s", "none"), "empty").collect()} == {(0, 0, 0, 0, None, None, None, 0)}
