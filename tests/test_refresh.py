"""The gated daily job: stops at a failing gate, completes on clean data, resumes after a stop."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from emporium import config, schemas
from emporium.plans import quality
from emporium.plans.ingest import BatchRejected
from emporium.plans.ledger import read_ledger
from emporium.plans.refresh import STAGES, StopRequested, build_silver, warehouse_refresh
from emporium.sources.warehouse import Warehouse
from tests import golden

RUN = "manual__2026-04-10T02:00:00+00:00"
START = dt.datetime(2026, 4, 9, tzinfo=dt.timezone.utc)
END = dt.datetime(2026, 4, 10, tzinfo=dt.timezone.utc)
AT = dt.datetime(2026, 4, 10, 2, tzinfo=dt.timezone.utc)


def empty_feeds(spark):
    return {feed: spark.createDataFrame([], schemas.feed_schema(t) if t != "raw_events" else schemas.RAW_EVENTS)
            for feed, t in schemas.FEED_TARGETS.items()}


def feeds_with_second_batch(spark):
    feeds = empty_feeds(spark)
    feeds["order_feed"] = golden.second_batch(spark)
    return feeds


def fresh(spark, **overrides):
    root = tempfile.mkdtemp(prefix="refresh-")
    base = golden.write_folder(spark, os.path.join(root, "base"), **overrides)
    prefix = os.path.basename(root).replace("-", "_").lower() + "_"
    return Warehouse(spark, os.path.join(root, "wh"), base=base, catalog_prefix=prefix), base


FIRST = "manual__2026-04-09T02:00:00+00:00"


def run(spark, wh, feeds, stop_after=None, run_id=RUN):
    return warehouse_refresh(wh, feeds, golden.regions(spark), run_id, START, END, AT, stop_after=stop_after)


def loaded(spark):
    """A clean warehouse after a first run: the order fact exists, so the next run is incremental."""
    wh, base = fresh(spark, country="US", stray="K3")
    first = run(spark, wh, empty_feeds(spark), run_id=FIRST).collect()
    assert [(r.raw_orders, r.fact_orders, r.mart_customers) for r in first] == [(6, 5, 5)]
    return wh


def test_the_first_event_fact_reads_the_raw_events_once(spark, monkeypatch):
    wh, _ = fresh(spark, country="US", stray="K3")
    wh.publish("country_regions", golden.regions(spark))
    read, tables = Warehouse.read_raw, []
    monkeypatch.setattr(Warehouse, "read_raw", lambda self, table, *rest: tables.append(table) or read(self, table, *rest))
    silver_tables = build_silver(wh, spark)
    assert sorted(tables) == sorted(schemas.RAW_SCHEMAS)
    assert silver_tables["fct_web_events"].count() == silver_tables["bronze_events"].count() > 0
    assert wh.month_state("fct_web_events")["loads"] == wh.raw_loads("raw_events")


def test_failing_gate_stops_before_gold(spark):
    wh, _ = fresh(spark)
    with pytest.raises(quality.QualityGateError):
        run(spark, wh, empty_feeds(spark))
    assert wh.has_table("fct_orders") and not wh.has_table("customer_revenue_mart")
    row = read_ledger(wh).where(F.col("run_id") == RUN).first()
    assert row.status == config.RUN_RAW_LOADED


def test_clean_run_completes(spark):
    wh = loaded(spark)
    out = run(spark, wh, feeds_with_second_batch(spark)).collect()
    assert [(r.raw_orders, r.fact_orders, r.mart_customers) for r in out] == [(9, 6, 5)]
    row = read_ledger(wh).where(F.col("run_id") == RUN).first()
    assert (row.status, row.rows_loaded) == (config.RUN_COMPLETED, 9)


def test_batch_with_nulls_is_refused(spark):
    wh, _ = fresh(spark, country="US", stray="K3")
    feeds = feeds_with_second_batch(spark)
    feeds["order_feed"] = feeds["order_feed"].withColumn(
        "status", F.when(F.col("order_id") == "N6", F.lit(None)).otherwise(F.col("status")))
    with pytest.raises(BatchRejected):
        run(spark, wh, feeds)
    assert wh.raw_paths("raw_orders") == []


def _snapshot(wh, names):
    return {n: sorted(tuple(r) for r in wh.read_table(n).collect()) for n in names}


NAMES = ["dim_customers", "dim_products", "fct_orders", "fct_web_events", "customer_revenue_mart",
         "daily_revenue_mart", "marketing_funnel_mart"]


@pytest.fixture(scope="module")
def uninterrupted(spark):
    ref = loaded(spark)
    summary = run(spark, ref, feeds_with_second_batch(spark)).collect()
    return summary, _snapshot(ref, NAMES)


@pytest.mark.parametrize("stage", STAGES[:-1])
def test_resume_after_stop_equals_uninterrupted(spark, stage, uninterrupted):
    names = NAMES
    expected, tables = uninterrupted
    wh = loaded(spark)
    with pytest.raises(StopRequested):
        run(spark, wh, feeds_with_second_batch(spark), stop_after=stage)
    again = run(spark, wh, feeds_with_second_batch(spark)).collect()
    assert again == expected
    assert _snapshot(wh, names) == tables
    raw = wh.read_raw("raw_orders", schemas.RAW_ORDERS)
    assert raw.count() == raw.select("order_id", "updated_at").distinct().count()
    assert read_ledger(wh).where(F.col("run_id") == RUN).count() == 1


def test_uncommitted_segment_stays_invisible(spark):
    """A load that stopped after writing a segment but before its commit leaves no trace."""
    from emporium.plans.ingest import append_new, ingest_batch
    wh, _ = fresh(spark, country="US", stray="K3")
    stored = wh.read_raw("raw_orders", schemas.RAW_ORDERS)
    stray = wh.new_attempt("stopped")
    wh.write_segment("raw_orders", stray, append_new(stored, golden.second_batch(spark), "raw_orders", AT))
    assert wh.read_raw("raw_orders", schemas.RAW_ORDERS).count() == 6
    out = {r.table_name: r.new_rows for r in
           ingest_batch(wh, feeds_with_second_batch(spark), RUN, START, END, AT).collect()}
    assert out["raw_orders"] == 3
    again = {r.table_name: r.new_rows for r in
             ingest_batch(wh, feeds_with_second_batch(spark), RUN, START, END, AT).collect()}
    assert again["raw_orders"] == 0
    assert wh.read_raw("raw_orders", schemas.RAW_ORDERS).count() == 9


def test_published_tables_are_in_the_catalog(spark):
    wh = loaded(spark)
    p = wh.catalog_prefix
    assert spark.table(f"{p}gold.customer_revenue_mart").count() == 5
    assert spark.table(f"{p}silver.fct_orders").count() == 5
    assert spark.table(f"{p}raw.raw_orders").count() == 6
    other = loaded(spark)
    run(spark, wh, feeds_with_second_batch(spark))
    assert spark.table(f"{p}silver.fct_orders").count() == 6
    assert spark.table(f"{p}raw.raw_orders").count() == 9
    # Another session reads bronze; another warehouse keeps its own tables.
    session = spark.newSession()
    assert session.table(f"{p}bronze.bronze_orders").where("order_id = 'N2'").first()["status"] == "refunded"
    assert session.table(f"{other.catalog_prefix}silver.fct_orders").count() == 5


def test_a_database_of_another_warehouse_is_refused(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), catalog_prefix="taken_").database("gold")
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(spark, str(tmp_path / "two"), catalog_prefix="taken_").database("gold")


def test_a_raw_table_exists_before_its_first_row(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), catalog_prefix="unloaded_")
    for name, schema in schemas.RAW_SCHEMAS.items():
        table = spark.table(wh.register_raw(name, schema))
        assert table.count() == 0
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in schema]
