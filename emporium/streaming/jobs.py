"""Streaming jobs over the raw tables read as file streams.

Stateful work (latest version per order, least row per event, counters,
per-session figures) is kept in Spark's checkpointed state store, so a
restart resumes without losing or repeating input.  Each micro-batch's
changed rows go to an idempotent batch log (see :mod:`emporium.streaming.log`);
results are read from the log, keeping per key the row of its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium import config, schemas
from emporium.plans import gold, silver, web_analytics
from emporium.plans.bronze import bronze_orders
from emporium.schemas import MONEY_SUM
from emporium.session import prepare
from emporium.sources.warehouse import Warehouse, warehouse_in_checkpoint_folder
from emporium.streaming.log import BatchLog


def table_stream(spark: SparkSession, folder: str, table: str, schema, files_per_trigger: int | None = None):
    """Read ``{folder}/{table}.parquet`` as a stream.

    The table may be a folder that keeps receiving files, or a single file
    (then its parent folder is watched for that file name).
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _run(stream_df: DataFrame, log: BatchLog, checkpoint: str, mode: str = "update", transform=None) -> None:
    """Drive a stream to the end of its input with exactly-once writes to ``log``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(transform(batch) if transform else batch, batch_id)

    query = (stream_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def _latest_per_key(log_rows: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (log_rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
            .drop("__rn", "batch_id"))


# Order versions -----------------------------------------------------------------

def latest_order_versions(orders_stream: DataFrame) -> DataFrame:
    """Streaming state: per order, the version with the greatest (updated_at, ingested_at).

    A version arriving after a newer one leaves the state unchanged, so the
    result does not depend on arrival order.
    """
    order_cols = [f.name for f in schemas.RAW_ORDERS.fields]
    rest = [c for c in order_cols if c not in ("order_id", "updated_at", "ingested_at")]
    latest = orders_stream.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "ingested_at", *rest)).alias("v"))
    return latest.select("order_id", *[F.col(f"v.{c}").alias(c) for c in order_cols if c != "order_id"])


def maintain_latest_orders(spark: SparkSession, folder: str, wh: Warehouse, name: str = "order_latest") -> BatchLog:
    log = BatchLog(spark, f"{wh.root}/streams/{name}", schemas.RAW_ORDERS)
    stream = table_stream(spark, folder, "raw_orders", schemas.RAW_ORDERS)
    _run(latest_order_versions(stream), log, f"{wh.root}/streams/_checkpoints/{name}")
    return log


def order_fact_from_log(log: BatchLog) -> DataFrame:
    """The order fact (one row per order) from the latest-version log."""
    latest = _latest_per_key(log.read(), ["order_id"])
    return silver.fct_orders(bronze_orders(latest)).select(*silver.FCT_ORDER_COLUMNS)


def stream_order_upserts(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Apply order versions as they arrive; the latest version of each order wins.

    The fact is published as a table after the stream has drained.
    """
    prepare(spark)
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "stream-orders")
    log = maintain_latest_orders(spark, folder, wh)
    return wh.publish("fct_orders", order_fact_from_log(log))


def stream_daily_revenue(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Completed and refunded counts and completed revenue per order day, each order counted once."""
    prepare(spark)
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "stream-daily")
    fact = order_fact_from_log(maintain_latest_orders(spark, folder, wh))
    daily = (fact.where(F.col("is_completed") | F.col("is_refunded")).groupBy("order_date").agg(
        F.count_if(F.col("is_completed")).alias("completed_orders"),
        F.count_if(F.col("is_refunded")).alias("refunded_orders"),
        F.coalesce(F.sum(F.when(F.col("is_completed"), F.col("gross_revenue"))), F.lit(0))
        .cast(MONEY_SUM).alias("gross_revenue")))
    return wh.publish("daily_revenue_stream", daily)


# Web events -------------------------------------------------------------------------

def stream_hourly_event_counts(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Events per UTC hour and event name; no event is dropped for arriving late.

    No watermark: the state holds one counter per (hour, name), which grows
    with the time span, not with the events.
    """
    prepare(spark)
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "stream-hourly")
    schema = "event_hour timestamp, event_name string, events long"
    from pyspark.sql.types import _parse_datatype_string
    log = BatchLog(spark, f"{wh.root}/streams/hourly", _parse_datatype_string(schema))
    events = table_stream(spark, folder, "raw_events", schemas.RAW_EVENTS)
    counts = events.groupBy(F.date_trunc("hour", "occurred_at").alias("event_hour"),
                            F.lower("event_name").alias("event_name")).agg(F.count(F.lit(1)).alias("events"))
    _run(counts, log, f"{wh.root}/streams/_checkpoints/hourly")
    return _latest_per_key(log.read(), ["event_hour", "event_name"])


def session_state(events: DataFrame) -> DataFrame:
    """Streaming state per session: least lower-cased source and a count per funnel step."""
    name = F.lower("event_name")
    return events.groupBy("session_id").agg(
        F.min(F.lower("utm_source")).alias("utm_source"),
        *[F.count_if(name == F.lit(step)).alias(col) for step, col in config.FUNNEL_STEPS])


def stream_funnel_by_source(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per-source sessions and step totals; a session counts under its final least source."""
    prepare(spark)
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "stream-funnel")
    cols = ", ".join(f"{c} long" for _, c in config.FUNNEL_STEPS)
    from pyspark.sql.types import _parse_datatype_string
    log = BatchLog(spark, f"{wh.root}/streams/sessions",
                   _parse_datatype_string(f"session_id string, utm_source string, {cols}"))
    events = table_stream(spark, folder, "raw_events", schemas.RAW_EVENTS)
    _run(session_state(events), log, f"{wh.root}/streams/_checkpoints/sessions")
    sessions = _latest_per_key(log.read(), ["session_id"])
    return gold.marketing_funnel_mart(sessions)


def stream_session_windows(spark: SparkSession, folder: str, warehouse: Warehouse | None = None,
                           gap_minutes: int = config.SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions closed by thirty minutes of inactivity, late events merged in.

    The stream keeps an exactly-once log of events per customer and instant;
    sessions are cut from the log, so an event arriving late joins (or
    bridges) the sessions it belongs to instead of being dropped.
    """
    prepare(spark)
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "stream-sessions")
    from pyspark.sql.types import _parse_datatype_string
    log = BatchLog(spark, f"{wh.root}/streams/session_events",
                   _parse_datatype_string("event_id string, customer_id string, occurred_at timestamp"))
    events = table_stream(spark, folder, "raw_events", schemas.RAW_EVENTS)
    _run(events.select("event_id", "customer_id", "occurred_at"), log,
         f"{wh.root}/streams/_checkpoints/session_events", mode="append")
    logged = _latest_per_key(log.read(), ["event_id"])
    sessions = web_analytics.sessions_by_inactivity_gap(logged, gap_minutes)
    return sessions.select("customer_id", "session_start", "session_end", "events")


def least_row_per_event(events: DataFrame) -> DataFrame:
    """Streaming state: per event id, the row whose other columns are least (arrival order free)."""
    rest = [f.name for f in schemas.RAW_EVENTS.fields if f.name != "event_id"]
    least = events.groupBy("event_id").agg(F.min(F.struct(*rest)).alias("v"))
    return least.select("event_id", *[F.col(f"v.{c}").alias(c) for c in rest])


def stream_events_append(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Read the event feed as a stream and append each new event once to raw events.

    Rows with a null go to a reject log.  Complete rows are reduced to the
    least row per event id in streaming state; once the stream has drained,
    ids already stored are dropped and the rest are appended to the raw
    events as one committed segment.  Returns the rows appended.
    """
    prepare(spark)
    wh = warehouse or warehouse_in_checkpoint_folder(spark, folder, "stream-events")
    feed = table_stream(spark, folder, "event_feed", schemas.RAW_EVENTS)
    has_null = None
    for f in schemas.RAW_EVENTS.fields:
        cond = F.col(f.name).isNull()
        has_null = cond if has_null is None else (has_null | cond)
    rejects = BatchLog(spark, f"{wh.root}/streams/event_rejects", schemas.RAW_EVENTS)
    _run(feed.where(has_null), rejects, f"{wh.root}/streams/_checkpoints/event_rejects", mode="append")
    accepted = BatchLog(spark, f"{wh.root}/streams/event_accepted", schemas.RAW_EVENTS)
    _run(least_row_per_event(feed.where(~has_null)), accepted,
         f"{wh.root}/streams/_checkpoints/event_accepted")
    candidates = _latest_per_key(accepted.read(), ["event_id"])
    stored = wh.read_raw("raw_events", schemas.RAW_EVENTS).select("event_id")
    new_rows = candidates.join(stored, "event_id", "left_anti")
    attempt = wh.new_attempt("stream_events_append")
    wh.write_segment("raw_events", attempt, new_rows)
    wh.commit(attempt, {"table": "raw_events"})
    return spark.read.parquet(wh.segment_path("raw_events", attempt))
