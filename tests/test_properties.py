"""Properties: incremental equals full when nothing is late, range ranks equal window
ranks, and results do not depend on the number of partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium import config, queries
from emporium.operators.rank import global_rank
from emporium.operators.upsert import high_water_mark
from emporium.plans import bronze, silver
from tests.compare import diff


def test_incremental_equals_full_without_late_versions(spark, sf001):
    raw = queries.Layers(spark, sf001).t.raw_orders
    cut = F.lit(config.INCREMENTAL_CUT)
    stored = silver.fct_orders(bronze.bronze_orders(raw.where(F.col("ingested_at") < cut)))
    mark = high_water_mark(stored, "updated_at", config.EMPTY_MARK)
    # Drop the late versions: loaded after the cut but changed below the mark.
    on_time = raw.where((F.col("ingested_at") < cut) |
                        (F.unix_micros("updated_at") >= F.lit(mark)))
    inc = silver.fct_orders_incremental(on_time, stored).collect()
    full = silver.fct_orders(bronze.bronze_orders(on_time)).collect()
    a, b, na, nb = diff(inc, full)
    assert not na and not nb


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("dense", [True, False])
@pytest.mark.parametrize("descending", [True, False])
def test_range_rank_equals_window_rank(spark, seed, dense, descending):
    rnd = random.Random(seed)
    # Made-up values with many ties and some nulls.
    rows = [(i, None if rnd.random() < 0.1 else rnd.randint(0, 40)) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r.k: r.r for r in global_rank(df, "v", "r", descending=descending, dense=dense,
                                         buckets=rnd.randint(1, 9)).collect()}
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    fn = F.dense_rank() if dense else F.rank()
    want = {r.k: r.r for r in df.withColumn("r", fn.over(Window.orderBy(order))).collect()}
    nonnull = {k for k, v in rows if v is not None}
    assert {k: got[k] for k in nonnull} == {k: want[k] for k in nonnull}
    if dense:
        assert all(got[k] == max(want.values()) for k in set(got) - nonnull)
    else:
        assert all(got[k] == len(nonnull) + 1 for k in set(got) - nonnull)


@pytest.mark.parametrize("name", ["customer_revenue_mart", "fct_web_events", "sessions_by_inactivity_gap",
                                  "last_touch_order_attribution", "customer_order_gaps", "customer_rfm"])
def test_independent_of_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = getattr(queries, name)(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = getattr(queries, name)(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    a, b, na, nb = diff(few, many)
    assert not na and not nb


def test_crowded_slices_are_cut_finer_and_stay_exact(spark, sf001):
    """With a tiny slice limit every slice is crowded; numbering must not change."""
    from emporium.operators.ordered import sequence_number, with_adaptive_bucket
    events = queries.Layers(spark, sf001).bronze_events
    sliced = with_adaptive_bucket(events, ["session_id"], "occurred_at", max_rows=2)
    assert sliced.select("__slice").distinct().count() > events.select(
        F.floor(F.unix_micros("occurred_at") / 3_600_000_000)).distinct().count()
    got = sequence_number(sliced, ["session_id"], [F.col("occurred_at"), F.col("event_id")], "__slice", "n")
    want = events.withColumn("n", F.row_number().over(
        Window.partitionBy("session_id").orderBy("occurred_at", "event_id")))
    a, b, na, nb = diff(got.select("event_id", "n").collect(), want.select("event_id", "n").collect())
    assert not na and not nb


@pytest.mark.parametrize("name", ["sessions_by_inactivity_gap", "last_touch_order_attribution",
                                  "customer_order_gaps", "fct_web_events", "session_step_transitions"])
def test_queries_exact_when_every_slice_is_crowded(spark, sf001, name, monkeypatch):
    from emporium.operators import ordered
    from emporium.plans import sql
    from tests.compare import rows_of_sql
    monkeypatch.setattr(ordered, "SLICE_ROW_LIMIT", 2)
    got = getattr(queries, name)(spark, sf001).collect()
    a, b, na, nb = diff(got, rows_of_sql(sf001, sql.statement(name)))
    assert not na and not nb, (a, b)


def test_rank_in_thousands_of_ranges(spark):
    values = spark.range(20_000).selectExpr("id", "cast(pmod(id * 7919, 20000) as decimal(12,2)) as v")
    ranked = global_rank(values, "v", "r", buckets=3000)
    assert ranked.where("r != 20000 - v").count() == 0 and ranked.count() == 20_000


def test_a_long_chain_is_one_component(spark):
    from emporium.operators.graph import connected_components

    edges = spark.range(999).selectExpr("id as src", "id + 1 as dst")
    labels = connected_components(spark.range(1001), edges).groupBy("label").count().collect()
    assert {r.label: r["count"] for r in labels} == {0: 1000, 1000: 1}
