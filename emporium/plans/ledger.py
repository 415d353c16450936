"""The run ledger: one row per run, upserted as the run progresses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium import config, schemas
from emporium.sources.tables import conform_types


def read_ledger(warehouse) -> DataFrame:
    """The current ledger: the published one, else the base folder's."""
    if warehouse.has_table("pipeline_runs"):
        return conform_types(warehouse.read_table("pipeline_runs"), schemas.PIPELINE_RUNS)
    return warehouse.read_raw("pipeline_runs", schemas.PIPELINE_RUNS)


def record_run(ledger: DataFrame, run_id: str, dag_id: str, start: dt.datetime, end: dt.datetime,
               rows: int, run_time: dt.datetime) -> DataFrame:
    """Insert the run as ``raw_loaded``, or on a repeat update only status, rows and time.

    A full outer join on ``run_id`` with per-column precedence: the stored row
    keeps its dag id and interval, the new values set status, row count and
    ``created_at``.  Every other run is unchanged.
    """
    spark = ledger.sparkSession
    new = spark.createDataFrame(
        [(run_id, dag_id, start, end, config.RUN_RAW_LOADED, int(rows), run_time)], schemas.PIPELINE_RUNS)
    old = ledger.alias("o")
    n = new.alias("n")
    j = old.join(n, F.col("o.run_id") == F.col("n.run_id"), "full_outer")
    return j.select(
        F.coalesce("o.run_id", "n.run_id").alias("run_id"),
        F.coalesce("o.dag_id", "n.dag_id").alias("dag_id"),
        F.coalesce("o.data_interval_start", "n.data_interval_start").alias("data_interval_start"),
        F.coalesce("o.data_interval_end", "n.data_interval_end").alias("data_interval_end"),
        F.coalesce("n.status", "o.status").alias("status"),
        F.coalesce("n.rows_loaded", "o.rows_loaded").cast("long").alias("rows_loaded"),
        F.coalesce("n.created_at", "o.created_at").alias("created_at"))


def mark_completed(ledger: DataFrame, run_id: str, raw_orders: int) -> DataFrame:
    """Set the run's status to ``completed`` and its row count; an unknown id changes nothing."""
    match = F.col("run_id") == F.lit(run_id)
    return ledger.withColumns({
        "status": F.when(match, F.lit(config.RUN_COMPLETED)).otherwise(F.col("status")),
        "rows_loaded": F.when(match, F.lit(int(raw_orders)).cast("long")).otherwise(F.col("rows_loaded")),
    })


def summary_counts(raw_orders: DataFrame, fct_orders: DataFrame, mart: DataFrame) -> dict[str, int]:
    """Row counts of raw orders, the order fact and the customer mart, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
             for name, df in (("raw_orders", raw_orders), ("fact_orders", fct_orders),
                              ("mart_customers", mart))]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).collect()
    return {r["name"]: int(r["n"]) for r in rows}


def summary_frame(spark, run_id: str, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(run_id, counts["raw_orders"], counts["fact_orders"], counts["mart_customers"])],
        "run_id string, raw_orders bigint, fact_orders bigint, mart_customers bigint")
