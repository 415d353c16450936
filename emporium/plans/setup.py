"""Set up a warehouse: its layers, typed raw tables, the run ledger and the bronze views."""

from __future__ import annotations

from emporium import schemas
from emporium.plans.ledger import read_ledger

LAYERS = ["raw", "bronze", "silver", "gold"]


def _newest(source: str, schema, key: str) -> str:
    """The latest version of each key, ties broken by the other columns, as ``operators.latest`` picks it."""
    versions = ["updated_at", "ingested_at"]
    rest = [f.name for f in schema.fields if f.name not in (key, *versions)]
    order = [*[f"{c} DESC NULLS LAST" for c in versions], *[f"{c} ASC NULLS FIRST" for c in rest]]
    return (f"SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY {', '.join(order)}) "
            f"AS row_number_latest FROM {source}) WHERE row_number_latest = 1")


def bronze_view_queries(source_of) -> dict[str, str]:
    """SQL of each bronze model over the raw tables; ``source_of`` gives a raw table's name in the catalog."""
    customers = _newest(source_of("raw_customers"), schemas.RAW_CUSTOMERS, "customer_id")
    orders = _newest(source_of("raw_orders"), schemas.RAW_ORDERS, "order_id")
    return {
        "bronze_customers": f"""
            SELECT customer_id, TRIM(full_name) AS full_name, LOWER(TRIM(email)) AS email, UPPER(country) AS country_code,
                   TRIM(city) AS city, created_at, updated_at, ingested_at, CAST(row_number_latest AS bigint) AS row_number_latest
            FROM ({customers})""",
        "bronze_products": f"""
            SELECT product_id, TRIM(product_name) AS product_name, LOWER(TRIM(category)) AS category,
                   CAST(unit_price AS decimal(12,2)) AS unit_price, updated_at, ingested_at
            FROM {source_of("raw_products")}""",
        "bronze_orders": f"""
            SELECT order_id, customer_id, product_id, ordered_at, TO_DATE(ordered_at) AS order_date, quantity,
                   CAST(unit_price AS decimal(12,2)) AS unit_price, CAST(discount_amount AS decimal(12,2)) AS discount_amount,
                   status, updated_at, ingested_at, CAST(row_number_latest AS bigint) AS row_number_latest
            FROM ({orders})""",
        "bronze_events": f"""
            SELECT event_id, customer_id, session_id, LOWER(event_name) AS event_name, occurred_at,
                   TO_DATE(occurred_at) AS event_date, LOWER(utm_source) AS utm_source, loaded_at
            FROM {source_of("raw_events")}""",
    }


def set_up(warehouse) -> dict[tuple[str, str], str]:
    """Create whatever is missing; return the catalog name of every raw table and bronze view by (layer, name).

    Layers are databases.  Raw tables and the ledger have their declared types
    before the first row.  The views last: other sessions read them, and they
    show later loads.  Running it again changes no row.
    """
    for layer in LAYERS:
        warehouse.database(layer)
    names = {("raw", t): warehouse.register_raw(t, schema) for t, schema in schemas.RAW_SCHEMAS.items()}
    if not warehouse.has_table("pipeline_runs"):
        warehouse.publish("pipeline_runs", read_ledger(warehouse))
    names["raw", "pipeline_runs"] = warehouse.register_table("raw", "pipeline_runs")
    for view, query in bronze_view_queries(lambda t: names["raw", t]).items():
        names["bronze", view] = warehouse.register_view("bronze", view, query)
    return names
