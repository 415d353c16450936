"""Streams resume from their checkpoint without losing or repeating input."""

import os
import tempfile

from pyspark.sql import functions as F

from emporium import schemas
from emporium.sources.warehouse import Warehouse
from emporium.streaming import jobs
from emporium.streaming.log import BatchLog
from tests.compare import diff


def _arrivals(spark, src_folder, work, table, schema, parts):
    """Split a table into ``parts`` files by a hash of its first column (arrival order is arbitrary)."""
    df = spark.read.parquet(os.path.join(src_folder, f"{table}.parquet"))
    key = schema.fields[0].name
    return [df.where(F.pmod(F.hash(key), F.lit(parts)) == i) for i in range(parts)]


def test_order_stream_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-restart-")
    landing = os.path.join(work, "landing")
    chunks = _arrivals(spark, sf001, work, "raw_orders", schemas.RAW_ORDERS, 4)
    wh = Warehouse(spark, os.path.join(work, "wh"))
    # First two arrivals, then a stop; then the rest and a restart on the same checkpoint.
    for i, chunk in enumerate(chunks[:2]):
        chunk.write.mode("append").parquet(os.path.join(landing, "raw_orders.parquet"))
    jobs.maintain_latest_orders(spark, landing, wh)
    for chunk in chunks[2:]:
        chunk.write.mode("append").parquet(os.path.join(landing, "raw_orders.parquet"))
    log = jobs.maintain_latest_orders(spark, landing, wh)
    got = jobs.order_fact_from_log(log).collect()
    from emporium import queries
    want = queries.fct_orders(spark, sf001).collect()
    a, b, na, nb = diff(got, want)
    assert not na and not nb, (a, b)


def test_replayed_batch_is_written_once(spark):
    work = tempfile.mkdtemp(prefix="batch-log-")
    log = BatchLog(spark, os.path.join(work, "log"), schemas.COUNTRY_REGIONS)
    rows = spark.createDataFrame([("US", "North America")], schemas.COUNTRY_REGIONS)
    log.write(rows, 0)
    log.write(rows, 0)  # a replay after a restart
    log.write(rows, 1)
    assert log.read().count() == 2


def _land(chunks, landing, table):
    for chunk in chunks:
        chunk.write.mode("append").parquet(os.path.join(landing, f"{table}.parquet"))


def test_event_streams_survive_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="event-restart-")
    landing = os.path.join(work, "landing")
    chunks = _arrivals(spark, sf001, work, "raw_events", schemas.RAW_EVENTS, 3)
    wh = Warehouse(spark, os.path.join(work, "wh"))
    _land(chunks[:1], landing, "raw_events")
    jobs.stream_hourly_event_counts(spark, landing, warehouse=wh)
    jobs.stream_funnel_by_source(spark, landing, warehouse=wh)
    _land(chunks[1:], landing, "raw_events")
    counts = jobs.stream_hourly_event_counts(spark, landing, warehouse=wh).collect()
    funnel = jobs.stream_funnel_by_source(spark, landing, warehouse=wh).collect()
    from emporium import queries
    want_counts = queries.hourly_event_volume(spark, sf001).select("event_hour", "event_name", "events").collect()
    a, b, na, nb = diff(counts, want_counts)
    assert not na and not nb, (a, b)
    a, b, na, nb = diff(funnel, queries.marketing_funnel_mart(spark, sf001).collect())
    assert not na and not nb, (a, b)


def test_event_append_restart_appends_nothing_twice(spark, sf001):
    work = tempfile.mkdtemp(prefix="append-restart-")
    wh = Warehouse(spark, os.path.join(work, "wh"), base=sf001)
    first = jobs.stream_events_append(spark, sf001, warehouse=wh).count()
    stored = wh.read_raw("raw_events", schemas.RAW_EVENTS).count()
    again = jobs.stream_events_append(spark, sf001, warehouse=wh).count()
    assert first > 0 and again == 0
    assert wh.read_raw("raw_events", schemas.RAW_EVENTS).count() == stored
    rejects = BatchLog(spark, os.path.join(wh.root, "streams", "event_rejects"), schemas.RAW_EVENTS).read()
    assert rejects.count() > 0
