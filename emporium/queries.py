"""Named warehouse queries over a folder of raw tables.

Each function takes a session and the folder holding the raw tables
(``raw_customers``, ``raw_products``, ``raw_orders``, ``raw_events``, the
feeds, ``country_regions`` and ``pipeline_runs``, one Parquet table each) and
returns the query's DataFrame, building every layer it needs in memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import config, schemas
from emporium.plans import audits, bronze, customer_history, gold, monthly, quality, reports, silver
from emporium.plans import orders_analytics as oa
from emporium.plans import web_analytics as wa
from emporium.plans import ingest as ingest_plan
from emporium.plans import ledger as ledger_plan
from emporium.plans import refresh as refresh_plan
from emporium.plans.profile import column_profile
from emporium.plans.setup import set_up
from emporium.session import prepare
from emporium.sources.seed import seed_country_regions as _seed
from emporium.sources.warehouse import Warehouse, warehouse_in_checkpoint_folder
from emporium.sources.tables import TableFolder


class Layers:
    """Lazily built models over one folder of raw tables (nothing is written)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.t = TableFolder(spark, folder)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def bronze_customers(self):
        return self._get("bc", lambda: bronze.bronze_customers(self.t.raw_customers))

    @property
    def bronze_products(self):
        return self._get("bp", lambda: bronze.bronze_products(self.t.raw_products))

    @property
    def bronze_orders(self):
        return self._get("bo", lambda: bronze.bronze_orders(self.t.raw_orders))

    @property
    def bronze_events(self):
        return self._get("be", lambda: bronze.bronze_events(self.t.raw_events))

    @property
    def dim_customers(self):
        return self._get("dc", lambda: silver.dim_customers(self.bronze_customers, self.t.country_regions))

    @property
    def dim_products(self):
        return self._get("dp", lambda: silver.dim_products(self.bronze_products))

    @property
    def dim_dates(self):
        return self._get("dd", lambda: silver.dim_dates(self.spark))

    @property
    def fct_orders(self):
        return self._get("fo", lambda: silver.fct_orders(self.bronze_orders))

    @property
    def fct_web_events(self):
        return self._get("fw", lambda: silver.fct_web_events(self.bronze_events))

    @property
    def session_metrics(self):
        # The event fact is the bronze events plus their position; the session
        # summary does not use the position, so it aggregates bronze events
        # directly and skips the numbering shuffle.
        return self._get("sm", lambda: gold.session_metrics(self.bronze_events))

    @property
    def customer_revenue_mart(self):
        return self._get("cm", lambda: gold.customer_revenue_mart(self.dim_customers, self.fct_orders))

    @property
    def daily_revenue_mart(self):
        return self._get("dm", lambda: gold.daily_revenue_mart(self.fct_orders, self.dim_dates))

    @property
    def marketing_funnel_mart(self):
        return self._get("mm", lambda: gold.marketing_funnel_mart(self.session_metrics))

    def stored_fact_before(self, cut: dt.datetime) -> DataFrame:
        """The order fact as a full build over raw orders ingested before ``cut``."""
        early = self.t.raw_orders.where(F.col("ingested_at") < F.lit(cut))
        return silver.fct_orders(bronze.bronze_orders(early))


# Bronze ---------------------------------------------------------------------

def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).bronze_customers


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).bronze_products


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).bronze_orders


def bronze_events(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).bronze_events


# Silver ---------------------------------------------------------------------

def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).dim_products


def _published(spark: SparkSession, folder: str, name: str, model: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    """Replace table ``name`` by ``model`` and return the table as published."""
    return (warehouse or warehouse_in_checkpoint_folder(spark, folder, name)).publish(name, model)


def fct_orders(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and publish the order fact in full."""
    return _published(spark, folder, "fct_orders", Layers(spark, folder).fct_orders, warehouse)


def incremental_delta(spark: SparkSession, folder: str,
                      cut: dt.datetime = config.INCREMENTAL_CUT) -> DataFrame:
    layers = Layers(spark, folder)
    return silver.incremental_delta(layers.t.raw_orders, layers.stored_fact_before(cut))


def fct_orders_incremental(spark: SparkSession, folder: str,
                           cut: dt.datetime = config.INCREMENTAL_CUT, warehouse: Warehouse | None = None) -> DataFrame:
    """Bring the stored order fact up to date; without one, start from the rows loaded before ``cut``.

    The fact is stored by month.  The months that change are written beside the
    stored ones and take their place together when complete.
    """
    layers = Layers(spark, folder)
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "fct_orders")
    if not wh.has_table("fct_orders"):
        monthly.store_by_month(wh, "fct_orders", layers.stored_fact_before(cut))
    return monthly.refresh_orders(wh, layers.t.raw_orders)


def facts_monthly_backfill(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replay the load history into the order and event facts; what each load changed in each month."""
    tables = Layers(spark, folder).t
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "backfill")
    return monthly.backfill(wh, tables.raw_orders, tables.raw_events)


def fct_web_events(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and publish the event fact."""
    return _published(spark, folder, "fct_web_events", Layers(spark, folder).fct_web_events, warehouse)


# Gold -----------------------------------------------------------------------

def session_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).session_metrics


def customer_revenue_mart(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and publish the customer value mart."""
    return _published(spark, folder, "customer_revenue_mart", Layers(spark, folder).customer_revenue_mart, warehouse)


def daily_revenue_mart(spark: SparkSession, folder: str,
                       start: dt.date = config.DAILY_MART_START,
                       end: dt.date = config.DAILY_MART_END, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and publish the daily revenue mart."""
    layers = Layers(spark, folder)
    mart = gold.daily_revenue_mart(layers.fct_orders, layers.dim_dates, start, end)
    return _published(spark, folder, "daily_revenue_mart", mart, warehouse)


def marketing_funnel_mart(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and publish the marketing funnel mart."""
    return _published(spark, folder, "marketing_funnel_mart", Layers(spark, folder).marketing_funnel_mart, warehouse)


# Reports --------------------------------------------------------------------

def report_segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return reports.segment_revenue(gold.customer_revenue(layers.dim_customers, layers.fct_orders))


def report_recent_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_revenue(Layers(spark, folder).daily_revenue_mart)


def report_source_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.source_funnel(Layers(spark, folder).marketing_funnel_mart)


def segment_revenue_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer segment straight from the raw tables, writing nothing."""
    layers = Layers(spark, folder)
    return reports.segment_revenue(gold.customer_revenue(layers.dim_customers, layers.fct_orders))


# Order analytics ------------------------------------------------------------



def latest_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    return oa.latest_product_versions(Layers(spark, folder).t.raw_products)


def revenue_by_category_daily(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return oa.revenue_by_category_daily(layers.fct_orders, oa.latest_product_versions(layers.t.raw_products))


def revenue_by_region_monthly(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    regions = oa.customer_regions(layers.bronze_customers, layers.t.country_regions)
    return oa.revenue_by_region_monthly(layers.fct_orders, regions)


def dashboard_revenue_cube(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the table behind the revenue dashboard: every combination of four attributes, with all totals."""
    layers = Layers(spark, folder)
    cube = oa.revenue_cube(layers.fct_orders, oa.latest_product_versions(layers.t.raw_products),
                           oa.customer_regions(layers.bronze_customers, layers.t.country_regions))
    return _published(spark, folder, "dashboard_revenue_cube", cube, warehouse)


def weekly_revenue_iso(spark: SparkSession, folder: str) -> DataFrame:
    return oa.weekly_revenue_iso(Layers(spark, folder).fct_orders)


def top_products_by_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    layers = Layers(spark, folder)
    return oa.top_products_by_category(layers.fct_orders, oa.latest_product_versions(layers.t.raw_products), k)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return oa.customer_rfm(Layers(spark, folder).fct_orders)


def cohort_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return oa.cohort_retention_monthly(Layers(spark, folder).fct_orders)


def refund_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return oa.refund_rate_by_product(Layers(spark, folder).fct_orders)


def product_copurchase_pairs(spark: SparkSession, folder: str, min_baskets: int = 3) -> DataFrame:
    return oa.product_copurchase_pairs(Layers(spark, folder).fct_orders, min_baskets)


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return oa.customer_order_gaps(Layers(spark, folder).fct_orders)


def discount_floor_orders(spark: SparkSession, folder: str) -> DataFrame:
    return oa.discount_floor_orders(Layers(spark, folder).fct_orders)


def new_vs_returning_daily(spark: SparkSession, folder: str) -> DataFrame:
    return oa.new_vs_returning_daily(Layers(spark, folder).fct_orders)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return oa.order_status_transitions(Layers(spark, folder).t.raw_orders)


def late_arriving_orders(spark: SparkSession, folder: str) -> DataFrame:
    return oa.late_arriving_orders(Layers(spark, folder).t.raw_orders)


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return oa.product_price_changes(Layers(spark, folder).t.raw_products)


def fct_orders_reconciliation(spark: SparkSession, folder: str,
                              cut: dt.datetime = config.INCREMENTAL_CUT) -> DataFrame:
    layers = Layers(spark, folder)
    incremental = silver.fct_orders_incremental(layers.t.raw_orders, layers.stored_fact_before(cut))
    return oa.fct_orders_reconciliation(incremental, layers.fct_orders)


# Web analytics --------------------------------------------------------------

def session_duration_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return wa.session_duration_by_source(Layers(spark, folder).bronze_events)


def cart_abandonment_daily(spark: SparkSession, folder: str) -> DataFrame:
    return wa.cart_abandonment_daily(Layers(spark, folder).bronze_events)


def first_touch_source(spark: SparkSession, folder: str) -> DataFrame:
    return wa.first_touch_source(Layers(spark, folder).bronze_events)


def hourly_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    return wa.hourly_event_volume(Layers(spark, folder).bronze_events)


def daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return wa.daily_active_customers(Layers(spark, folder).t.raw_events)


def event_load_latency_daily(spark: SparkSession, folder: str) -> DataFrame:
    return wa.event_load_latency_daily(Layers(spark, folder).t.raw_events)


def session_step_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return wa.session_step_transitions(Layers(spark, folder).bronze_events)


def ordered_funnel_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return wa.ordered_funnel_by_source(Layers(spark, folder).bronze_events)


def sessions_by_inactivity_gap(spark: SparkSession, folder: str,
                               gap_minutes: int = config.SESSION_GAP_MINUTES) -> DataFrame:
    return wa.sessions_by_inactivity_gap(Layers(spark, folder).t.raw_events, gap_minutes)


def web_to_order_conversion_daily(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return wa.web_to_order_conversion_daily(layers.t.raw_events, layers.fct_orders)


def last_touch_order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return wa.last_touch_order_attribution(layers.fct_orders, layers.bronze_events)


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return wa.customer_360(layers.dim_customers, layers.fct_orders, layers.bronze_events)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder).t
    return wa.source_freshness({n: t.table(n) for n in ["raw_customers", "raw_products", "raw_orders",
                                                         "raw_events"]})


# Customer history -----------------------------------------------------------

def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder).t
    return customer_history.customer_history_scd2(t.raw_customers, t.country_regions)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history.customer_identity_clusters(Layers(spark, folder).t.raw_customers)


# Approximate figures --------------------------------------------------------


# Quality checks -------------------------------------------------------------



class _CheckedTables(Mapping):
    """The tables the checks read, each built only when a check asks for it."""

    NAMES = ["raw_customers", "bronze_customers", "bronze_products", "bronze_orders", "bronze_events",
             "dim_customers", "dim_products", "dim_dates", "fct_orders", "fct_web_events",
             "customer_revenue_mart", "daily_revenue_mart", "marketing_funnel_mart"]

    def __init__(self, layers: Layers):
        self.layers = layers

    def __getitem__(self, name: str) -> DataFrame:
        if name == "raw_customers":
            return self.layers.t.raw_customers
        if name not in self.NAMES:
            raise KeyError(name)
        return getattr(self.layers, name)

    def __iter__(self):
        return iter(self.NAMES)

    def __len__(self) -> int:
        return len(self.NAMES)


def _checked_tables(layers: Layers) -> Mapping[str, DataFrame]:
    return _CheckedTables(layers)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_report(_checked_tables(Layers(spark, folder)))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_report(_checked_tables(Layers(spark, folder)))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.accepted_values_report(_checked_tables(Layers(spark, folder)))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.relationships_report(_checked_tables(Layers(spark, folder)))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.non_negative_report(_checked_tables(Layers(spark, folder)))


def check_row_rule(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_rule_report(Layers(spark, folder).fct_orders)


def quality_report_bronze_silver(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(_checked_tables(Layers(spark, folder)), quality.BRONZE_SILVER_CHECKS)


def quality_report_gold(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(_checked_tables(Layers(spark, folder)), quality.GOLD_CHECKS)


# Loading, ledger and the daily job --------------------------------------------



def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a new warehouse, then load the folder's raw tables into it.

    Returns each raw table and bronze view with the rows that a query found on
    it before the load and, from another session, after it.
    """
    prepare(spark)
    wh, t = warehouse_in_checkpoint_folder(spark, None, "setup"), TableFolder(spark, folder)
    names = set_up(wh)
    before = _row_counts(spark, names)
    attempt = wh.new_attempt("first-load")
    for table in schemas.RAW_SCHEMAS:
        wh.write_segment(table, attempt, t.table(table))
    wh.commit(attempt, {"tables": list(schemas.RAW_SCHEMAS)})
    after = _row_counts(prepare(spark.newSession()), names)
    return spark.createDataFrame([(*name, before[name], after[name]) for name in names],
                                 "layer string, table_name string, rows_before bigint, rows_after bigint")


def _row_counts(session: SparkSession, names: Mapping[tuple[str, str], str]) -> dict[tuple[str, str], int]:
    return {name: session.table(place).count() for name, place in names.items()}


def feeds_of(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four incoming batches of a folder, typed."""
    t = TableFolder(spark, folder)
    return {feed: t.feed(feed) for feed in schemas.FEED_TARGETS}


def conform_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every null in the incoming batches, reported before anything is loaded."""
    prepare(spark)
    return ingest_plan.conform_batch(feeds_of(spark, folder))


def seed_country_regions(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the lookup (fully replaced) and return the published table."""
    prepare(spark)
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "seed")
    return wh.publish("country_regions", _seed(TableFolder(spark, folder).country_regions))


def append_orders(spark: SparkSession, folder: str, feed: DataFrame,
                  run_time: dt.datetime = config.DEFAULT_RUN_TIME,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Append the new keys of an order batch to raw orders; return the rows appended."""
    prepare(spark)
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "append")
    stored = wh.read_raw("raw_orders", schemas.RAW_ORDERS)
    attempt = wh.new_attempt("append_orders")
    wh.write_segment("raw_orders", attempt, ingest_plan.append_new(stored, feed, "raw_orders", run_time))
    wh.commit(attempt, {"table": "raw_orders"})
    return spark.read.parquet(wh.segment_path("raw_orders", attempt))


def ingest_feeds(spark: SparkSession, folder: str, feeds: dict[str, DataFrame],
                 run_id: str = config.DEFAULT_RUN_ID,
                 start: dt.datetime = config.DEFAULT_INTERVAL_START,
                 end: dt.datetime = config.DEFAULT_INTERVAL_END,
                 run_time: dt.datetime = config.DEFAULT_RUN_TIME,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Load incoming batches into the raw tables of a warehouse on top of ``folder``."""
    prepare(spark)
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "ingest")
    return ingest_plan.ingest_batch(wh, feeds, run_id, start, end, run_time)


def run_ledger(spark: SparkSession, folder: str, run_id: str = config.DEFAULT_RUN_ID,
               dag_id: str = config.DEFAULT_DAG_ID,
               start: dt.datetime = config.DEFAULT_INTERVAL_START,
               end: dt.datetime = config.DEFAULT_INTERVAL_END, rows: int = 0,
               run_time: dt.datetime = config.DEFAULT_RUN_TIME,
               warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert a run into the ledger, write the ledger back and return it."""
    prepare(spark)
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "ledger")
    ledger = ledger_plan.record_run(ledger_plan.read_ledger(wh), run_id, dag_id, start, end, rows, run_time)
    return wh.publish("pipeline_runs", ledger)


def run_summary(spark: SparkSession, folder: str, run_id: str | None = None,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Counts of raw orders, fact orders and mart customers; the run is marked completed.

    Without a ``run_id`` the ledger's most recent run is summarised.  The fact
    and the mart are built in full from the folder's raw tables.
    """
    layers = Layers(spark, folder)
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "summary")
    if run_id is None:
        latest = ledger_plan.read_ledger(wh).orderBy(F.col("created_at").desc(), F.col("run_id").desc()).first()
        run_id = latest["run_id"] if latest else config.DEFAULT_RUN_ID
    wh.publish("fct_orders", layers.fct_orders)
    wh.publish("customer_revenue_mart", layers.customer_revenue_mart)
    return refresh_plan.run_summary(wh, run_id)


def warehouse_refresh_job(spark: SparkSession, folder: str, feeds: dict[str, DataFrame],
                          run_id: str = config.DEFAULT_RUN_ID,
                          start: dt.datetime = config.DEFAULT_INTERVAL_START,
                          end: dt.datetime = config.DEFAULT_INTERVAL_END,
                          run_time: dt.datetime = config.DEFAULT_RUN_TIME,
                          warehouse: Warehouse | None = None, stop_after: str | None = None) -> DataFrame:
    """The daily job on a warehouse whose raw tables start from ``folder``."""
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "refresh")
    lookup = TableFolder(spark, folder).country_regions
    return refresh_plan.warehouse_refresh(wh, feeds, lookup, run_id, start, end, run_time,
                                          stop_after=stop_after)


def raw_data_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the raw tables and the incoming feeds."""
    t = Layers(spark, folder).t
    return reduce(DataFrame.unionByName, [column_profile(t.table(name), name)
                                          for name in [*schemas.RAW_SCHEMAS, *schemas.FEED_TARGETS]])


# Relational databases -----------------------------------------------------------


def late_order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day, order versions below the incremental high-water mark of earlier loads."""
    return oa.late_order_corrections(Layers(spark, folder).t.raw_orders)


def customer_lifetime_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue of each monthly cohort by months since its first purchase, with running totals."""
    return oa.customer_lifetime_curve(Layers(spark, folder).fct_orders)


def region_funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel step totals per session day and customer region."""
    layers = Layers(spark, folder)
    regions = oa.customer_regions(layers.bronze_customers, layers.t.country_regions)
    return wa.region_funnel_by_day(layers.session_metrics, regions)


# Audits ---------------------------------------------------------------------------

def feed_replay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per incoming feed, replayed, contradicting, repeated and late rows."""
    t = Layers(spark, folder).t
    return audits.feed_replay_report({table: getattr(t, table) for table in schemas.RAW_SCHEMAS},
                                     feeds_of(spark, folder))


def refund_lag_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of the days from an order's completion to its refund."""
    t = Layers(spark, folder).t
    return audits.refund_lag_by_category(t.raw_orders, oa.latest_product_versions(t.raw_products))


def order_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Charged prices against the catalogue prices valid at the time, per product."""
    layers = Layers(spark, folder)
    return audits.order_price_audit(layers.fct_orders, layers.t.raw_products)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How later loads changed the revenue reported for each order day."""
    return audits.revenue_restatements(Layers(spark, folder).t.raw_orders)
