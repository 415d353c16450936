"""Daily ingest: conform the incoming batches, append only new keys, record the run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium import config, schemas
from emporium.operators.upsert import new_keys_only
from emporium.sources.tables import conform_types


class BatchRejected(RuntimeError):
    """Raised when an incoming batch breaks the raw schemas; nothing is loaded."""


def conform_batch(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every (feed row, column) whose value is null, before anything is loaded.

    Identical feed rows are reported once with their number of
    ``occurrences``; ``row_key`` is the row's first column.  Only rows with a
    null are grouped, one aggregation per feed, so a row repeated very many
    times is folded before it is shuffled.
    """
    parts = []
    for feed, target in schemas.FEED_TARGETS.items():
        if feed not in feeds:
            continue
        df = feeds[feed]
        cols = df.columns
        incomplete = df.where(F.greatest(*[F.col(c).isNull() for c in cols], F.lit(False)))
        grouped = incomplete.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        nulls = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
        exploded = grouped.select(F.col(cols[0]).cast("string").alias("row_key"), "__n",
                                  F.explode(nulls).alias("column_name"))
        parts.append(exploded.where(F.col("column_name").isNotNull()).select(
            F.lit(target).alias("table_name"), "column_name", "row_key",
            F.col("__n").cast("long").alias("occurrences")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stamp(feed: DataFrame, table: str, run_time: dt.datetime) -> DataFrame:
    """Feed rows in the raw table's column order, with the load time stamped if the table has one."""
    stamped = feed
    col = schemas.STAMPED_COLUMN.get(table)
    if col:
        stamped = feed.withColumn(col, F.lit(run_time).cast(T.TimestampType()))
    return conform_types(stamped, schemas.RAW_SCHEMAS[table])


def append_new(stored: DataFrame, feed: DataFrame, table: str, run_time: dt.datetime) -> DataFrame:
    """Feed rows whose key is not stored yet, one per key, stamped with ``run_time``.

    The stored row always wins; among feed rows sharing a new key the one
    whose other columns are least (text by code point) is kept, whatever the
    arrival order.
    """
    keys = schemas.RAW_KEYS[table]
    feed_cols = [f.name for f in schemas.RAW_SCHEMAS[table].fields
                 if f.name != schemas.STAMPED_COLUMN.get(table)]
    chosen = new_keys_only(conform_types(feed, T.StructType(
        [schemas.RAW_SCHEMAS[table][c] for c in feed_cols])), stored, keys)
    return stamp(chosen, table, run_time)


def ingest_batch(warehouse, feeds: Mapping[str, DataFrame], run_id: str,
                 data_interval_start: dt.datetime, data_interval_end: dt.datetime,
                 run_time: dt.datetime, dag_id: str = config.DEFAULT_DAG_ID) -> DataFrame:
    """Load the four feeds into the warehouse's raw tables and record the run.

    1. Refuse the whole batch if any feed row has a null (nothing is written).
    2. Write each table's new rows as an uncommitted segment of this attempt.
    3. Commit the attempt: the four appends become visible together.
    4. Upsert the run's ledger row as ``raw_loaded`` with the rows inserted.

    A rerun after a stop at any point inserts only what is still missing, so
    no key is stored twice and the ledger keeps one row per run.  Returns one
    row per raw table with the rows this call inserted.
    """
    from emporium.plans.ledger import read_ledger, record_run

    spark: SparkSession = warehouse.spark
    if conform_batch(feeds).take(1):
        raise BatchRejected(f"run {run_id}: incoming batch holds nulls; nothing was loaded")
    attempt = warehouse.new_attempt(run_id)
    counts: dict[str, int] = {}
    for feed, table in schemas.FEED_TARGETS.items():
        stored = warehouse.read_raw(table, schemas.RAW_SCHEMAS[table])
        new_rows = append_new(stored, feeds[feed], table, run_time)
        counts[table] = warehouse.write_segment(table, attempt, new_rows)
    warehouse.commit(attempt, {"run_id": run_id, "rows": counts})
    total = sum(counts.values())
    ledger = record_run(read_ledger(warehouse), run_id, dag_id, data_interval_start,
                        data_interval_end, total, run_time)
    warehouse.publish("pipeline_runs", ledger)
    return spark.createDataFrame([(t, counts[t]) for t in schemas.RAW_SCHEMAS],
                                 "table_name string, new_rows bigint")
