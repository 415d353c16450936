"""Facts stored by month: equal to full builds after every load, and untouched months keep their files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium import schemas
from emporium.plans import bronze, monthly, silver
from emporium.sources.warehouse import Warehouse
from tests import golden
from tests.golden import ts
from tests.test_plans import plan_text


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def full(orders, events):
    return {"fct_orders": silver.fct_orders(bronze.bronze_orders(orders)), "fct_web_events": silver.fct_web_events(bronze.bronze_events(events))}


def made_up(spark):
    order = golden._order
    orders = [order("N1", "K1", "G1", ts(1, 5), 1, "4.00", "0.00", "created", ts(1, 5), ts(1, 6)),
              order("N2", "K1", "G1", ts(1, 7), 1, "4.00", "0.00", "created", ts(1, 9), ts(1, 10)),
              order("N3", "K1", "G1", ts(2, 7), 1, "4.00", "0.00", "created", ts(2, 7), ts(2, 8)),
              # N1 moves to February, N2 gets a version that is older than the stored one.
              order("N1", "K1", "G1", ts(2, 1), 1, "4.00", "0.00", "completed", ts(2, 5), ts(2, 6)),
              order("N2", "K1", "G1", ts(1, 7), 1, "4.00", "0.00", "late", ts(1, 8), ts(3, 10)),
              order("N3", "K1", "G1", ts(2, 7), 1, "4.00", "0.00", "refunded", ts(3, 7), ts(3, 8))]
    events = [("E2", "K1", "V1", "purchase", ts(1, 31, 23), "email", ts(1, 31, 23)), ("E3", "K1", "V1", "purchase", ts(2, 1), "email", ts(2, 1)),
              ("E4", "K1", "V2", "purchase", ts(1, 3), "email", ts(1, 3)), ("E1", "K1", "V1", "page_view", ts(1, 31, 22), "email", ts(3, 1))]
    return spark.createDataFrame(orders, schemas.RAW_ORDERS), spark.createDataFrame(events, schemas.RAW_EVENTS)


def test_what_each_load_changes(spark, tmp_path):
    orders, events = made_up(spark)
    wh = Warehouse(spark, str(tmp_path / "wh"), catalog_prefix="monthly_")
    report = monthly.backfill(wh, orders, events)
    jan, feb, mar = (dt.date(2026, m, 1) for m in (1, 2, 3))
    expected = [("fct_orders", jan, jan, 2, 0, 0, 2), ("fct_orders", feb, jan, 0, 1, 0, 1), ("fct_orders", feb, feb, 2, 0, 0, 2),
                ("fct_orders", mar, feb, 0, 0, 1, 2), ("fct_web_events", jan, jan, 2, 0, 0, 2), ("fct_web_events", feb, feb, 1, 0, 0, 1),
                ("fct_web_events", mar, jan, 1, 0, 1, 3), ("fct_web_events", mar, feb, 0, 0, 1, 1)]
    assert sorted(map(tuple, report.collect())) == expected
    for name, model in full(orders, events).items():
        assert rows(wh.read_table(name)) == rows(model) == rows(spark.newSession().table(wh.register_table("silver", name)))
    # The last load changed no January order, so that month keeps the files of the second load.
    assert {m: f[:11] for m, f in wh.month_state("fct_orders")["months"].items()} == {"2026-01-01": "m-000000002", "2026-02-01": "m-000000003"}
    assert rows(monthly.backfill(wh, orders, events)) == rows(report)


def test_a_stopped_backfill_goes_on(spark, odd, tmp_path, monkeypatch):
    orders, events = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("raw_orders", "raw_events"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    write, seen = Warehouse._write_marker, []

    def stop_third(self, path, payload):
        seen.append(path)
        if len(seen) == 3:
            raise InterruptedError
        write(self, path, payload)

    monkeypatch.setattr(Warehouse, "_write_marker", stop_third)
    with pytest.raises(InterruptedError):
        monthly.backfill(wh, orders, events)
    report = monthly.backfill(wh, orders, events)
    assert report.count() == report.select("fact", "load_month", "fact_month").distinct().count()
    for name, model in full(orders, events).items():
        assert rows(wh.read_table(name)) == rows(model)
        last = {r[0]: r[1] for r in report.where(F.col("fact") == name).groupBy("fact_month").agg(F.max_by("rows_after", "load_month")).collect()}
        assert last == {r[0]: r[1] for r in model.groupBy(F.trunc(monthly.DATES[name], "month").cast("date")).count().collect()}


def test_an_unchanged_delta_writes_no_month(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    orders, _ = made_up(spark)
    first = rows(monthly.store_by_month(wh, "fct_orders", silver.fct_orders(bronze.bronze_orders(orders))))
    before = wh.month_state("fct_orders")["months"]
    assert rows(monthly.refresh_orders(wh, orders)) == first
    assert wh.month_state("fct_orders")["months"] == before
    # Publishing the table as a whole replaces all months.
    wh.publish("fct_orders", wh.read_table("fct_orders").limit(1))
    assert wh.month_state("fct_orders") is None and wh.read_table("fct_orders").count() == 1


def test_a_load_of_new_orders_looks_up_only_the_stored_ones(spark, tmp_path, monkeypatch):
    """Keys that no stored row has are not sent to the months' untouched rows."""
    orders, _ = made_up(spark)
    wh, sent = Warehouse(spark, str(tmp_path / "wh")), []
    monthly.store_by_month(wh, "fct_orders", silver.fct_orders(bronze.bronze_orders(orders)))
    loaded = orders.where("order_id = 'N1'").unionByName(
        orders.where("order_id = 'N2'").crossJoin(spark.range(50)).withColumn("order_id", F.concat(F.lit("M"), "id")).drop("id"))
    old, new = monthly.changed_orders(wh.read_table("fct_orders"), loaded)
    monkeypatch.setattr(monthly, "bounded_broadcast", lambda df: sent.append(df.count()) or df)
    monthly.apply_changes(wh, "fct_orders", old, new)
    assert sent == [1]
    assert rows(wh.read_table("fct_orders")) == rows(silver.fct_orders(bronze.bronze_orders(orders.unionByName(loaded))))


def test_a_load_is_read_once_from_its_files(spark, tmp_path):
    """Numbering the sessions of a load goes back neither to the raw files nor to those of the stored fact."""
    _, events = made_up(spark)
    events.write.parquet(str(tmp_path / "raw"))
    raw, wh = spark.read.parquet(str(tmp_path / "raw")), Warehouse(spark, str(tmp_path / "wh"))
    march = F.lit("2026-03-01").cast("date")
    monthly.store_by_month(wh, "fct_web_events", silver.fct_web_events(bronze.bronze_events(raw.where(F.col("loaded_at") < march))))
    for due in monthly.changed_events(wh.read_table("fct_web_events"), raw.where(F.col("loaded_at") >= march)):
        assert due.count() and "FileScan" not in plan_text(due)


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_stored_rows_of_few_and_of_many_keys(spark, monkeypatch, limit):
    monkeypatch.setattr(monthly, "BROADCAST_ROW_LIMIT", limit)
    stored = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, n int")
    loaded = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "key string")
    assert rows(monthly.rows_of_keys(stored, loaded, "key")) == [("a", 1), ("a", 1), ("a", 2)]
    assert rows(monthly.rows_of_keys(stored, loaded.limit(0), "key")) == []
