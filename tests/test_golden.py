"""Hand-checked results on the small golden warehouse."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from emporium import config, queries
from emporium.plans import bronze, gold, silver
from tests import golden


@pytest.fixture(scope="module")
def folder(spark):
    return golden.write_folder(spark, tempfile.mkdtemp(prefix="golden-") + "/t")


def d(day, month=4):
    return dt.date(2026, month, day)


def test_customer_cleaning(spark, folder):
    rows = {r.customer_id: r for r in queries.bronze_customers(spark, folder).collect()}
    k1 = rows["K1"]
    assert (k1.full_name, k1.email, k1.country_code, k1.city) == ("Ida Park", "ida@example.com", "BR", "Natal")
    regions = {r.customer_id: r.region for r in queries.dim_customers(spark, folder).collect()}
    assert regions["K4"] == "Unknown"
    prods = {r.product_id: r for r in queries.bronze_products(spark, folder).collect()}
    assert (prods["G1"].product_name, prods["G1"].category) == ("Lamp", "home")


def test_revenue_floor_and_flags(spark, folder):
    rev = {r.order_id: r.gross_revenue for r in queries.fct_orders(spark, folder).collect()}
    assert rev == {"N1": D("1000.00"), "N2": D("300.00"), "N3": D("300.00"), "N4": D("0.00"),
                   "N5": D("195.00")}


def test_session_positions(spark, folder):
    pos = {r.event_id: r.event_sequence_in_session for r in queries.fct_web_events(spark, folder).collect()}
    assert pos == {"E1": 1, "E2": 2, "E3": 3, "E4": 4, "E5": 1, "E6": 2, "E7": 3, "E8": 1}


def test_customer_mart(spark, folder):
    got = {r.customer_id: (r.completed_orders, r.lifetime_revenue, r.first_order_date, r.latest_order_date,
                           r.revenue_rank, r.customer_segment)
           for r in queries.customer_revenue_mart(spark, folder).collect()}
    assert got == {
        "K1": (1, D("1000.00"), d(1), d(1), 1, "high_value"),
        "K2": (1, D("300.00"), d(2), d(2), 2, "growth"),
        "K3": (1, D("0.00"), d(4), d(4), 3, "new_or_low_activity"),
        "K4": (0, D("0.00"), None, None, 4, "new_or_low_activity"),
        "K5": (1, D("300.00"), d(4), d(4), 2, "growth"),
    }


def test_daily_mart(spark, folder):
    rows = sorted(queries.daily_revenue_mart(spark, folder).collect(), key=lambda r: r.date_day)
    assert len(rows) == 50
    head = [(r.completed_orders, r.refunded_orders, r.gross_revenue, r.revenue_7d_avg) for r in rows[:10]]
    assert head == [
        (1, 0, D("1000.00"), D("1000.00")), (1, 0, D("300.00"), D("650.00")), (0, 0, D("0.00"), D("433.33")),
        (2, 0, D("300.00"), D("400.00")), (0, 0, D("0.00"), D("320.00")), (0, 0, D("0.00"), D("266.67")),
        (0, 0, D("0.00"), D("228.57")), (0, 1, D("0.00"), D("85.71")), (0, 0, D("0.00"), D("42.86")),
        (0, 0, D("0.00"), D("42.86"))]
    assert all(r.gross_revenue == 0 for r in rows[10:])


def test_funnel_mart(spark, folder):
    got = {r.utm_source: tuple(r)[1:] for r in queries.marketing_funnel_mart(spark, folder).collect()}
    assert got == {"direct": (1, 1, 1, 2, 0, 0, D("2.0000"), None),
                   "email": (2, 0, 0, 0, 3, 1, None, D("0.3333"))}


def test_failing_checks(spark, folder):
    report = queries.quality_report_bronze_silver(spark, folder).collect()
    failing = [(r.table_name, r.check_name, r.column_name, r.failures) for r in report if r.failures]
    assert failing == [("bronze_customers", "accepted_values", "country_code", 1),
                       ("fct_web_events", "relationships", "customer_id", 1)]
    assert all(r.failures == 0 for r in queries.quality_report_gold(spark, folder).collect())


def test_second_batch_incremental(spark, folder):
    from emporium.plans.ingest import append_new
    raw = golden.orders(spark)
    run_time = dt.datetime(2026, 4, 10, 2, tzinfo=dt.timezone.utc)
    appended = append_new(raw, golden.second_batch(spark), "raw_orders", run_time)
    assert sorted(r.order_id for r in appended.collect()) == ["N2", "N6", "N7"]
    stored = silver.fct_orders(bronze.bronze_orders(raw))
    both = raw.unionByName(appended)
    inc = {r.order_id: r for r in silver.fct_orders_incremental(both, stored).collect()}
    full = {r.order_id: r for r in silver.fct_orders(bronze.bronze_orders(both)).collect()}
    assert len(inc) == 6 and len(full) == 7
    assert inc["N5"].status == "refunded" and inc["N2"].status == "refunded"
    assert "N6" in inc and "N7" not in inc
    # A replay of the same batch inserts nothing.
    assert append_new(both, golden.second_batch(spark), "raw_orders", run_time).count() == 0


def test_rank_ties_and_missing_revenue(spark):
    rows = [("a", D("5.00")), ("b", D("5.00")), ("c", None), ("d", D("0.00")), ("e", D("7.00"))]
    df = spark.createDataFrame(rows, "k string, v decimal(12,2)")
    from emporium.operators.rank import dense_rank_desc, global_rank
    dense = {r.k: r.r for r in dense_rank_desc(df, "v", "r", buckets=3).collect()}
    assert dense == {"e": 1, "a": 2, "b": 2, "d": 3, "c": 4}
    comp = {r.k: r.r for r in global_rank(df, "v", "r", descending=False, dense=False, buckets=2).collect()}
    assert comp == {"d": 1, "a": 2, "b": 2, "e": 4, "c": 5}


def test_trailing_mean_on_short_window(spark, folder):
    fact = queries.fct_orders(spark, folder)
    dates = silver.dim_dates(spark)
    mart = gold.daily_revenue_mart(fact, dates, d(3), d(4)).collect()
    assert [(r.date_day, r.revenue_7d_avg) for r in mart] == [(d(3), D("0.00")), (d(4), D("150.00"))]


def test_summary_counts(spark, folder):
    from emporium.plans.ledger import summary_counts
    layers = queries.Layers(spark, folder)
    counts = summary_counts(layers.t.raw_orders, layers.fct_orders, layers.customer_revenue_mart)
    assert counts == {"raw_orders": 6, "fact_orders": 5, "mart_customers": 5}


def test_config_defaults_are_documented_dates():
    assert (config.DAILY_MART_END - config.DAILY_MART_START).days + 1 == 50


def test_calendar_matches_python_iso_calendar(spark):
    rows = silver.dim_dates(spark).collect()
    assert len(rows) == 275
    for r in rows:
        year, week, weekday = r.date_day.isocalendar()
        assert (r.day_of_week, r.week_of_year) == (weekday, week)
        assert (r.day_of_month, r.month_number, r.year_number) == (r.date_day.day, r.date_day.month, r.date_day.year)
        assert r.quarter_number == (r.date_day.month - 1) // 3 + 1
        assert r.is_weekend == (weekday >= 6)
