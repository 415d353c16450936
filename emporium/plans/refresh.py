"""The whole daily job on a warehouse folder, gated by the quality checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from emporium import config, schemas
from emporium.plans import bronze, gold, monthly, quality, silver
from emporium.plans.ingest import ingest_batch
from emporium.plans.ledger import mark_completed, read_ledger, summary_counts, summary_frame
from emporium.plans.setup import set_up
from emporium.session import cut_lineage, prepare
from emporium.sources.seed import seed_country_regions

SILVER_TABLES = ["dim_customers", "dim_products", "dim_dates", "fct_orders", "fct_web_events"]

STAGES = ["ingest", "seed", "silver", "gate_bronze_silver", "gold", "gate_gold", "summary"]


class StopRequested(RuntimeError):
    """Raised to stop the job after a named stage (used to rehearse restarts)."""


def _checkpoint(stage: str, stop_after: str | None) -> None:
    if stop_after == stage:
        raise StopRequested(f"stopped after stage {stage}")


def build_silver(warehouse, spark) -> dict[str, DataFrame]:
    """Publish the silver tables; return every table the first gate checks.

    Readers see bronze as views.  This run cleans the raw rows once and keeps
    the result in the checkpoint folder, for silver and for the gate.
    """
    loads = {t: warehouse.raw_loads(t) for t in schemas.RAW_SCHEMAS}
    raw = {t: warehouse.read_raw(t, s, loads[t]) for t, s in schemas.RAW_SCHEMAS.items()}
    lookup = warehouse.read_table("country_regions")
    b = {
        "bronze_customers": bronze.bronze_customers(raw["raw_customers"]),
        "bronze_products": bronze.bronze_products(raw["raw_products"]),
        "bronze_orders": bronze.bronze_orders(raw["raw_orders"]),
        "bronze_events": bronze.bronze_events(raw["raw_events"]),
    }
    b = {name: cut_lineage(df) for name, df in b.items()}
    s = {
        "dim_customers": warehouse.publish("dim_customers", silver.dim_customers(b["bronze_customers"], lookup)),
        "dim_products": warehouse.publish("dim_products", silver.dim_products(b["bronze_products"])),
        "dim_dates": warehouse.publish("dim_dates", silver.dim_dates(spark)),
    }
    s["fct_orders"] = (monthly.refresh_orders(warehouse, raw["raw_orders"]) if warehouse.has_table("fct_orders")
                       else monthly.store_by_month(warehouse, "fct_orders", silver.fct_orders(b["bronze_orders"])))
    s["fct_web_events"] = monthly.refresh_events(warehouse, loads["raw_events"], b["bronze_events"])
    return {"raw_customers": raw["raw_customers"], **b, **s}


def build_gold(warehouse, tables: Mapping[str, DataFrame],
               start: dt.date, end: dt.date) -> dict[str, DataFrame]:
    sessions = gold.session_metrics(tables["fct_web_events"])
    return {
        "customer_revenue_mart": warehouse.publish(
            "customer_revenue_mart", gold.customer_revenue_mart(tables["dim_customers"], tables["fct_orders"])),
        "daily_revenue_mart": warehouse.publish(
            "daily_revenue_mart", gold.daily_revenue_mart(tables["fct_orders"], tables["dim_dates"], start, end)),
        "marketing_funnel_mart": warehouse.publish(
            "marketing_funnel_mart", gold.marketing_funnel_mart(sessions)),
    }


def run_summary(warehouse, run_id: str) -> DataFrame:
    """Count raw orders, fact orders and mart customers; mark the run completed in the ledger."""
    spark = warehouse.spark
    raw_orders = warehouse.read_raw("raw_orders", schemas.RAW_ORDERS)
    counts = summary_counts(raw_orders, warehouse.read_table("fct_orders"),
                            warehouse.read_table("customer_revenue_mart"))
    warehouse.publish("pipeline_runs", mark_completed(read_ledger(warehouse), run_id, counts["raw_orders"]))
    return summary_frame(spark, run_id, counts)


def warehouse_refresh(warehouse, feeds: Mapping[str, DataFrame], lookup: DataFrame, run_id: str,
                      data_interval_start: dt.datetime, data_interval_end: dt.datetime,
                      run_time: dt.datetime, mart_start: dt.date = config.DAILY_MART_START,
                      mart_end: dt.date = config.DAILY_MART_END, stop_after: str | None = None) -> DataFrame:
    """Ingest, seed, bronze and silver, first gate, gold, second gate, summary and ledger.

    Each stage runs only if the previous one succeeded.  A failing gate raises
    :class:`quality.QualityGateError`: tables published before it stay, later
    ones keep their previous snapshots and the ledger row stays
    ``raw_loaded``.  Running again with the same ``run_id`` after a stop at
    any point ends with the same tables and ledger as one uninterrupted run:
    ingest skips stored keys, dimensions and gold are rebuilt, the order fact is
    idempotent under its own high-water mark, and the event fact knows which
    loads it holds.  Of both facts only the months that a run changes are written.
    """
    spark = prepare(warehouse.spark)
    set_up(warehouse)
    ingest_batch(warehouse, feeds, run_id, data_interval_start, data_interval_end, run_time)
    warehouse.register_table("raw", "pipeline_runs")
    _checkpoint("ingest", stop_after)
    warehouse.publish("country_regions", seed_country_regions(lookup))
    warehouse.register_table("raw", "country_regions")
    _checkpoint("seed", stop_after)
    tables = build_silver(warehouse, spark)
    for name in SILVER_TABLES:
        warehouse.register_table("silver", name)
    _checkpoint("silver", stop_after)
    quality.enforce(quality.quality_report(tables, quality.BRONZE_SILVER_CHECKS), "bronze_silver")
    _checkpoint("gate_bronze_silver", stop_after)
    marts = build_gold(warehouse, tables, mart_start, mart_end)
    for name in marts:
        warehouse.register_table("gold", name)
    _checkpoint("gold", stop_after)
    quality.enforce(quality.quality_report(marts, quality.GOLD_CHECKS), "gold")
    _checkpoint("gate_gold", stop_after)
    summary = run_summary(warehouse, run_id)
    warehouse.register_table("raw", "pipeline_runs")
    return summary
