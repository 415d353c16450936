"""Declared schemas and keys of the raw layer and the run ledger."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(12, 4)
MONEY_SUM = T.DecimalType(22, 2)

RAW_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", MONEY),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("ordered_at", T.TimestampType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount_amount", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PIPELINE_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("data_interval_start", T.TimestampType()),
    T.StructField("data_interval_end", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

COUNTRY_REGIONS = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("region", T.StringType()),
])

RAW_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_events": RAW_EVENTS,
}

# Primary keys of the raw tables: versioned entities are keyed by id and
# change time, events by their id.
RAW_KEYS = {
    "raw_customers": ["customer_id", "updated_at"],
    "raw_products": ["product_id", "updated_at"],
    "raw_orders": ["order_id", "updated_at"],
    "raw_events": ["event_id"],
}

# Each incoming feed and the raw table it loads into.
FEED_TARGETS = {
    "customer_feed": "raw_customers",
    "product_feed": "raw_products",
    "order_feed": "raw_orders",
    "event_feed": "raw_events",
}

# Raw tables whose load time is stamped by the loader; events bring their own.
STAMPED_COLUMN = {
    "raw_customers": "ingested_at",
    "raw_products": "ingested_at",
    "raw_orders": "ingested_at",
}


def feed_schema(table: str) -> T.StructType:
    """Schema of the feed for a raw table: the raw columns minus the load stamp."""
    stamp = STAMPED_COLUMN.get(table)
    return T.StructType([f for f in RAW_SCHEMAS[table].fields if f.name != stamp])
