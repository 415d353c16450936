"""Physical plans: no Python in the hot path, no single-task windows over large tables,
filters reaching the scan, and one row per key taken before the shuffle."""

import pytest

from emporium import queries
from emporium.plans.quality import Check, quality_report

# Queries whose plan may hold a single-partition window: the trailing mean of
# the daily mart runs over one row per day of a bounded calendar window.
BOUNDED_SERIES = {"late_order_corrections", "daily_revenue_mart", "report_recent_revenue", "check_not_null", "check_unique",
                  "check_non_negative", "quality_report_gold"}

PURE = [n for n in (
    "bronze_customers bronze_orders fct_orders fct_web_events session_metrics customer_revenue_mart "
    "daily_revenue_mart marketing_funnel_mart report_segment_revenue report_recent_revenue "
    "report_source_funnel revenue_by_category_daily revenue_by_region_monthly weekly_revenue_iso "
    "top_products_by_category customer_rfm cohort_retention_monthly product_copurchase_pairs "
    "customer_order_gaps new_vs_returning_daily session_step_transitions ordered_funnel_by_source "
    "sessions_by_inactivity_gap last_touch_order_attribution customer_360 customer_history_scd2 "
    "web_to_order_conversion_daily check_not_null check_unique quality_report_bronze_silver "
    "quality_report_gold incremental_delta late_order_corrections customer_lifetime_curve region_funnel_by_day").split()]


# These queries return the table they published, so the plan to look at is that of the model.
PUBLISHED = {"fct_orders", "fct_web_events", "customer_revenue_mart", "daily_revenue_mart", "marketing_funnel_mart"}


def planned(spark, folder, name):
    return getattr(queries.Layers(spark, folder), name) if name in PUBLISHED else getattr(queries, name)(spark, folder)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_windows(plan: str) -> int:
    """Windows without a partition spec: every row of their input meets in one task."""
    found = 0
    for part in plan.split("windowspecdefinition(")[1:]:
        first = part.split(",", 1)[0].strip()
        if first.startswith("specifiedwindowframe") or first.endswith(("NULLS FIRST", "NULLS LAST")):
            found += 1
    return found


@pytest.mark.parametrize("name", PURE)
def test_plan_shape(spark, sf001, name):
    plan = plan_text(planned(spark, sf001, name))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan, f"{name} runs Python: {python_node}"
    if name not in BOUNDED_SERIES:
        assert single_partition_windows(plan) == 0, f"{name} has a single-partition window"


def test_latest_version_limits_before_shuffle(spark, sf001):
    plan = plan_text(queries.bronze_orders(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_incremental_filter_reaches_scan(spark, sf001):
    plan = plan_text(queries.incremental_delta(spark, sf001))
    assert "GreaterThanOrEqual(updated_at" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(queries.daily_active_customers(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("utm_source" not in line and "loaded_at" not in line for line in scan)


def test_detector_sees_the_bounded_daily_window(spark, sf001):
    plan = plan_text(planned(spark, sf001, "daily_revenue_mart"))
    assert single_partition_windows(plan) == 1


def test_relationship_checks_count_values_before_the_join(spark):
    """Every orphan row is a failure, yet the join meets each value once."""
    check = Check("fct_web_events", "relationships", "customer_id", parent=("dim_customers", "customer_id"))
    parents = spark.createDataFrame([("a",), ("a",), (None,)], "customer_id string")
    for given, failures in (([("a",), ("x",), ("x",), ("y",), (None,)], 3), ([("a",), (None,)], 0), ([], 0)):
        tables = {"fct_web_events": spark.createDataFrame(given, "customer_id string").repartition(2), "dim_customers": parents}
        report = quality_report(tables, [check])
        assert "keys=[customer_id#" in plan_text(report)
        assert [r.failures for r in report.collect()] == [failures]
