"""The warehouse's data-quality checks and the two gates built from them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium import config
from emporium.operators import checks as C
from emporium.schemas import MONEY


class QualityGateError(RuntimeError):
    """Raised when a gate's report holds a check with failures."""

    def __init__(self, gate: str, failures: list[tuple[str, str, str | None, int]]):
        self.gate = gate
        self.failures = failures
        listed = ", ".join(f"{t}.{c or '-'} {k}={n}" for t, k, c, n in failures)
        super().__init__(f"quality gate '{gate}' failed {len(failures)} checks: {listed}")


@dataclass(frozen=True)
class Check:
    table: str
    kind: str  # not_null | unique | accepted_values | relationships | non_negative | row_rule
    column: str | None = None
    accepted: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None


def _completed_without_quantity() -> Column:
    return F.col("is_completed") & (F.col("quantity") <= 0)


# Named row rules: completed orders must have a positive quantity.
ROW_RULES: dict[str, Callable[[], Column]] = {
    "fct_orders": _completed_without_quantity,
}

STATUSES = tuple(config.ACCEPTED_STATUSES)

# The checks of the source, bronze and silver layers (the first gate).
BRONZE_SILVER_CHECKS: list[Check] = [
    Check("raw_customers", "not_null", "customer_id"),
    Check("raw_customers", "not_null", "updated_at"),
    Check("bronze_customers", "not_null", "customer_id"),
    Check("bronze_customers", "not_null", "email"),
    Check("bronze_customers", "unique", "customer_id"),
    Check("bronze_customers", "accepted_values", "country_code", tuple(config.ACCEPTED_COUNTRIES)),
    Check("bronze_products", "not_null", "product_id"),
    Check("bronze_products", "not_null", "unit_price"),
    Check("bronze_products", "unique", "product_id"),
    Check("bronze_products", "non_negative", "unit_price"),
    Check("bronze_orders", "not_null", "order_id"),
    Check("bronze_orders", "not_null", "customer_id"),
    Check("bronze_orders", "not_null", "product_id"),
    Check("bronze_orders", "unique", "order_id"),
    Check("bronze_orders", "accepted_values", "status", STATUSES),
    Check("bronze_events", "not_null", "event_id"),
    Check("bronze_events", "unique", "event_id"),
    Check("bronze_events", "accepted_values", "event_name", tuple(config.ACCEPTED_EVENT_NAMES)),
    Check("dim_customers", "not_null", "customer_id"),
    Check("dim_customers", "not_null", "region"),
    Check("dim_customers", "unique", "customer_id"),
    Check("dim_products", "not_null", "product_id"),
    Check("dim_products", "not_null", "category"),
    Check("dim_products", "unique", "product_id"),
    Check("dim_dates", "not_null", "date_day"),
    Check("dim_dates", "unique", "date_day"),
    Check("fct_orders", "not_null", "order_id"),
    Check("fct_orders", "not_null", "gross_revenue"),
    Check("fct_orders", "unique", "order_id"),
    Check("fct_orders", "relationships", "customer_id", parent=("dim_customers", "customer_id")),
    Check("fct_orders", "relationships", "product_id", parent=("dim_products", "product_id")),
    Check("fct_orders", "non_negative", "gross_revenue"),
    Check("fct_orders", "accepted_values", "status", STATUSES),
    Check("fct_orders", "row_rule"),
    Check("fct_web_events", "not_null", "event_id"),
    Check("fct_web_events", "unique", "event_id"),
    Check("fct_web_events", "relationships", "customer_id", parent=("dim_customers", "customer_id")),
]

# The checks of the three marts (the second gate).
GOLD_CHECKS: list[Check] = [
    Check("customer_revenue_mart", "not_null", "customer_id"),
    Check("customer_revenue_mart", "unique", "customer_id"),
    Check("customer_revenue_mart", "not_null", "lifetime_revenue"),
    Check("customer_revenue_mart", "non_negative", "lifetime_revenue"),
    Check("customer_revenue_mart", "accepted_values", "customer_segment", tuple(config.ACCEPTED_SEGMENTS)),
    Check("daily_revenue_mart", "not_null", "date_day"),
    Check("daily_revenue_mart", "unique", "date_day"),
    Check("daily_revenue_mart", "not_null", "gross_revenue"),
    Check("daily_revenue_mart", "non_negative", "gross_revenue"),
    Check("marketing_funnel_mart", "not_null", "utm_source"),
    Check("marketing_funnel_mart", "unique", "utm_source"),
]

ALL_CHECKS = BRONZE_SILVER_CHECKS + GOLD_CHECKS

# Key text identifying a row in the non-negative report, per table.
ROW_KEYS: dict[str, Callable[[], Column]] = {
    "bronze_products": lambda: F.concat_ws("|", F.col("product_id"),
                                           F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss")),
    "fct_orders": lambda: F.col("order_id"),
    "customer_revenue_mart": lambda: F.col("customer_id"),
    "daily_revenue_mart": lambda: F.date_format("date_day", "yyyy-MM-dd"),
}


def _as_text(c: Column, df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType.simpleString()
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _key(check: Check) -> tuple[str, str, str | None]:
    return check.table, check.kind, check.column


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: (table_name, check_name, column_name, failures), in check order.

    Not-null, non-negative and row-rule checks of a table are fused into one
    aggregation over that table; uniqueness and accepted values are one
    aggregation each; relationships one anti-join of counted values each.  The branches are
    unioned, so the report is one Spark job.
    """
    parts: list[DataFrame] = []
    order = {_key(c): i for i, c in enumerate(checks)}
    row_level: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind in ("not_null", "non_negative", "row_rule"):
            row_level.setdefault(check.table, []).append(check)
    for table, group in row_level.items():
        df = tables[table]
        measures = []
        for i, check in enumerate(group):
            if check.kind == "not_null":
                cond = F.col(check.column).isNull()
            elif check.kind == "non_negative":
                cond = F.col(check.column) < 0
            else:
                cond = ROW_RULES[table]()
            measures.append(F.count_if(cond).alias(f"m{i}"))
        fused = df.agg(*measures)
        stack = F.array(*[F.struct(F.lit(c.kind).alias("check_name"),
                                   F.lit(c.column).cast("string").alias("column_name"),
                                   F.col(f"m{i}").cast("long").alias("failures"))
                          for i, c in enumerate(group)])
        parts.append(fused.select(F.inline(stack)).select(F.lit(table).alias("table_name"), "*"))
    for check in checks:
        if check.kind not in ("unique", "accepted_values", "relationships"):
            continue
        df, failures = tables[check.table], F.count(F.lit(1))
        if check.kind == "unique":
            bad = C.repeated_values(df, check.column)
        elif check.kind == "accepted_values":
            bad = C.unaccepted_values(df, check.column, check.accepted)
        elif check.kind == "relationships":
            ptable, pcol = check.parent
            # Rows are counted per value before the shuffle, so a frequent value does not crowd one task of the join.
            values = df.groupBy(check.column).agg(F.count(F.lit(1)).alias("n"))
            bad, failures = C.orphan_rows(values, check.column, tables[ptable], pcol), F.coalesce(F.sum("n"), F.lit(0))
        else:
            continue
        parts.append(bad.agg(failures.cast("long").alias("failures")).select(
            F.lit(check.table).alias("table_name"), F.lit(check.kind).alias("check_name"),
            F.lit(check.column).cast("string").alias("column_name"), "failures"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    position = F.lit(len(order))
    for (t, k, c), i in order.items():
        match = (F.col("table_name") == t) & (F.col("check_name") == k) & \
            (F.col("column_name").eqNullSafe(F.lit(c).cast("string")))
        position = F.when(match, F.lit(i)).otherwise(position)
    return report.withColumn("__pos", position).orderBy("__pos").drop("__pos")


def enforce(report: DataFrame, gate: str) -> list[tuple[str, str, str | None, int]]:
    """Raise :class:`QualityGateError` if any check of the report has failures.

    The report has one row per check, so gathering it on the driver is bounded.
    """
    rows = [(r.table_name, r.check_name, r.column_name, int(r.failures)) for r in report.collect()]
    failing = [r for r in rows if r[3] > 0]
    if failing:
        raise QualityGateError(gate, failing)
    return rows


# Row-level reports ------------------------------------------------------------

def not_null_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Per not-null check: the number of null rows (0 passes)."""
    chosen = [c for c in checks if c.kind == "not_null"]
    return quality_report(tables, chosen).select("table_name", "column_name", "failures")


def unique_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Every repeated value of a column that must be unique, with its count."""
    parts = []
    for c in checks:
        if c.kind != "unique":
            continue
        df = tables[c.table]
        bad = C.repeated_values(df, c.column)
        parts.append(bad.select(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                                _as_text(F.col(c.column), df, c.column).alias("bad_value"),
                                F.col("n").cast("long").alias("n")))
    return _union(parts)


def accepted_values_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Every value outside a column's accepted list, with its number of rows."""
    parts = []
    for c in checks:
        if c.kind != "accepted_values":
            continue
        bad = C.unaccepted_values(tables[c.table], c.column, c.accepted)
        parts.append(bad.select(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                                F.col(c.column).cast("string").alias("bad_value"),
                                F.col("n").cast("long").alias("n")))
    return _union(parts)


CHILD_IDS = {"fct_orders": "order_id", "fct_web_events": "event_id"}


def relationships_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Fact rows whose customer or product has no row in its dimension."""
    parts = []
    for c in checks:
        if c.kind != "relationships":
            continue
        ptable, pcol = c.parent
        child_id = CHILD_IDS[c.table]
        bad = C.orphan_rows(tables[c.table].select(child_id, c.column), c.column, tables[ptable], pcol)
        parts.append(bad.select(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                                F.col(child_id).alias("child_id"), F.col(c.column).alias("bad_value")))
    return _union(parts)


def non_negative_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Every row whose checked amount is below zero."""
    parts = []
    for c in checks:
        if c.kind != "non_negative":
            continue
        bad = C.negative_rows(tables[c.table], c.column)
        parts.append(bad.select(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                                ROW_KEYS[c.table]().alias("row_key"), F.col(c.column).cast(MONEY).alias("amount")))
    return _union(parts)


def row_rule_report(fct_orders: DataFrame) -> DataFrame:
    """Completed orders whose quantity is not positive."""
    return C.rule_violations(fct_orders, _completed_without_quantity()).select(
        "order_id", "customer_id", "quantity", "status")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
