"""Facts stored by month, of which a load rewrites only the months it changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium import schemas
from emporium.operators.latest import latest_version
from emporium.operators.lookup import BROADCAST_ROW_LIMIT, bounded_broadcast
from emporium.plans import bronze, silver
from emporium.session import cut_lineage
from emporium.sources.warehouse import Warehouse

KEYS = {"fct_orders": "order_id", "fct_web_events": "event_id"}
DATES = {"fct_orders": "order_date", "fct_web_events": "event_date"}


def month_of(date: str) -> Column:
    """First day of a date's month as text; ``none`` for a null date."""
    return F.coalesce(F.date_format(F.trunc(date, "month"), "yyyy-MM-dd"), F.lit("none"))


def rows_of_keys(stored: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key is among those of ``loaded``, kept in the checkpoint folder.

    A load with few keys takes one pass over the stored rows.  Of many keys most
    are new, so the few that are stored are found first, from the keys alone;
    whole rows then need no shuffle.
    """
    keys = cut_lineage(loaded.select(key).distinct())
    if keys.count() > BROADCAST_ROW_LIMIT:
        keys = cut_lineage(stored.select(key).join(keys, key, "left_semi").distinct())
    return cut_lineage(stored.join(bounded_broadcast(keys), key, "left_semi"))


def changed_orders(stored: DataFrame, raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored fact rows that newly loaded order versions concern, and the rows due in their place.

    A version older than the stored one changes nothing.
    """
    loaded = cut_lineage(silver.fct_orders(bronze.bronze_orders(raw_orders)))
    old = rows_of_keys(stored, loaded, "order_id")
    both = old.withColumn("__new", F.lit(0)).unionByName(loaded.withColumn("__new", F.lit(1)))
    return old, latest_version(both, ["order_id"], ["updated_at", "__new"]).drop("__new")


def cleaned_events(raw_events: DataFrame) -> DataFrame:
    """Bronze events kept in the checkpoint folder: numbering them reads them several times."""
    return cut_lineage(bronze.bronze_events(raw_events))


def changed_events(stored: DataFrame, raw_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored events of the sessions that newly loaded events belong to, and those sessions numbered anew."""
    loaded = cleaned_events(raw_events)
    old = rows_of_keys(stored, loaded, "session_id")
    return old, silver.fct_web_events(old.select(*loaded.columns).unionByName(loaded))


def apply_changes(warehouse: Warehouse, name: str, old: DataFrame, new: DataFrame,
                  loads: Sequence[str] = ()) -> DataFrame:
    """Put the rows ``new`` in place of ``old`` in a fact stored by month; return the fact.

    Only months in which a row is added, removed or changed are written.  The
    untouched rows of those months are copied from their own folders without a
    shuffle, unless very many rows are replaced.  How many rows each month gained, lost,
    changed and now has is kept with the change.
    """
    key, month, state = KEYS[name], month_of(DATES[name]), warehouse.month_state(name)
    columns = [f["name"] for f in state["schema"]["fields"]]
    old, new = old.select(*columns), cut_lineage(new.select(*columns))
    # Rows are compared by a hash of their values and of which are null, since whole rows would be much to shuffle.
    values = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])

    def by_month(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(key, month.alias("month"), values.alias(side))

    changes = (by_month(old, "old").join(by_month(new, "new"), [key, "month"], "full")
               .groupBy("month").agg(F.count_if(F.col("old").isNull()).alias("rows_added"),
                                     F.count_if(F.col("new").isNull()).alias("rows_removed"),
                                     F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()
                                                & (F.col("old") != F.col("new"))).alias("rows_changed"))
               .where("rows_added + rows_removed + rows_changed > 0").collect())  # one row a month
    months = [c.month for c in changes]
    counts = dict(state.get("counts", {}))
    for c in changes:
        counts[c.month] = counts.get(c.month, 0) + c.rows_added - c.rows_removed
    replaced = bounded_broadcast(old.select(key).distinct())
    kept = warehouse.read_months(name, state, months).join(replaced, key, "left_anti").select(*columns)
    return warehouse.write_months(name, new.where(month.isin(months)), month, months, loads, kept, counts=counts, changes=[
        {**c.asDict(), "rows_after": counts[c.month]} for c in changes])


def store_by_month(warehouse: Warehouse, name: str, fact: DataFrame, loads: Sequence[str] = ()) -> DataFrame:
    """Publish a whole fact by month."""
    fact, month = cut_lineage(fact), month_of(DATES[name])
    counts = {r.month: r["count"] for r in fact.groupBy(month.alias("month")).count().collect()}  # one row a month
    return warehouse.write_months(name, fact, month, None, loads, counts=counts, changes=[
        {"month": m, "rows_added": n, "rows_removed": 0, "rows_changed": 0, "rows_after": n} for m, n in counts.items()])


def refresh_orders(warehouse: Warehouse, raw_orders: DataFrame) -> DataFrame:
    """Upsert the order versions at or after the stored fact's high-water mark, writing the months they change."""
    stored = warehouse.read_table("fct_orders")
    if warehouse.month_state("fct_orders") is None:
        stored = store_by_month(warehouse, "fct_orders", stored)
    delta = cut_lineage(silver.order_facts(silver.incremental_delta(raw_orders, stored)))
    old = rows_of_keys(stored, delta, "order_id")
    return apply_changes(warehouse, "fct_orders", old, delta)


def refresh_events(warehouse: Warehouse, loads: Sequence[str], bronze_events: DataFrame) -> DataFrame:
    """Add the events of loads that the stored fact lacks; only the sessions that they touch are numbered anew.

    ``bronze_events`` are the cleaned events of all ``loads``, from which the first fact is built.
    """
    state = warehouse.month_state("fct_web_events")
    if not state:
        return store_by_month(warehouse, "fct_web_events", silver.fct_web_events(bronze_events), loads)
    stored, missing = warehouse.read_table("fct_web_events"), [load for load in loads if load not in state["loads"]]
    if not missing:
        return stored
    rows = warehouse.read_raw("raw_events", schemas.RAW_EVENTS, missing)
    return apply_changes(warehouse, "fct_web_events", *changed_events(stored, rows), missing)


def backfill(warehouse: Warehouse, raw_orders: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Build both facts from the load history, month of loading by month, and report what each load changed.

    After each load the facts equal full builds from all rows loaded so far.  A
    load that a fact holds already is skipped, so a stopped backfill goes on
    where it was.  Returns one row per fact, load month and fact month with a
    change, read from the notes of the stored changes.
    """
    sources = [("fct_orders", raw_orders, "ingested_at", changed_orders),
               ("fct_web_events", raw_events, "loaded_at", changed_events)]
    reports = []
    for name, raw, stamp, changed in sources:
        loads = [r[0] for r in raw.select(month_of(stamp)).distinct().collect()]  # one row a month
        for load in sorted(loads):
            state = warehouse.month_state(name)
            if state and load in state["loads"]:
                continue
            first = F.lit(load).try_cast("date")
            rows = raw.where(F.col(stamp).isNull() if load == "none" else
                             (F.col(stamp) >= first) & (F.col(stamp) < F.add_months(first, 1)))
            if state:
                apply_changes(warehouse, name, *changed(warehouse.read_table(name), rows), [load])
            else:
                full = silver.fct_orders(bronze.bronze_orders(rows)) if name == "fct_orders" else \
                    silver.fct_web_events(cleaned_events(rows))
                store_by_month(warehouse, name, full, [load])
        reports.append(month_changes(warehouse, name))
    return reports[0].unionByName(reports[1])


def month_changes(warehouse: Warehouse, name: str) -> DataFrame:
    """What every load changed in each month of a fact: rows added, removed, changed and there afterwards."""
    notes = warehouse.spark.read.schema(
        "loads array<string>, changes array<struct<month string, rows_added long, rows_removed long, "
        "rows_changed long, rows_after long>>").json(f"{warehouse.root}/tables/{name}/months")
    return (notes.select(F.try_element_at("loads", F.lit(-1)).alias("load"), F.explode("changes").alias("c"))
            .select(F.lit(name).alias("fact"), F.col("load").try_cast("date").alias("load_month"),
                    F.col("c.month").try_cast("date").alias("fact_month"), "c.rows_added", "c.rows_removed",
                    "c.rows_changed", "c.rows_after"))
