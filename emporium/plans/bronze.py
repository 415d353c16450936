"""Bronze: cleaned and deduplicated raw entities."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporium.functions.dates import utc_date
from emporium.functions.money import to_money
from emporium.functions.text import clean_lower, lower, strip_spaces, upper
from emporium.operators.latest import latest_version


def bronze_customers(raw_customers: DataFrame) -> DataFrame:
    """Latest version of each customer, with trimmed text and normalised codes.

    Name and city are trimmed of ordinary spaces, email trimmed and lower-cased,
    the country upper-cased without trimming.
    """
    latest = latest_version(raw_customers, ["customer_id"], ["updated_at", "ingested_at"],
                            rank_column="row_number_latest")
    return latest.select(
        "customer_id",
        strip_spaces("full_name").alias("full_name"),
        clean_lower("email").alias("email"),
        upper("country").alias("country_code"),
        strip_spaces("city").alias("city"),
        "created_at", "updated_at", "ingested_at", "row_number_latest",
    )


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Product rows with trimmed name and trimmed lower-case category."""
    return raw_products.select(
        "product_id",
        strip_spaces("product_name").alias("product_name"),
        clean_lower("category").alias("category"),
        to_money("unit_price").alias("unit_price"),
        "updated_at", "ingested_at",
    )


def bronze_products(raw_products: DataFrame) -> DataFrame:
    """Every product version, cleaned; versions are not deduplicated."""
    return clean_products(raw_products)


def bronze_orders(raw_orders: DataFrame) -> DataFrame:
    """Latest version of each order with its UTC order date and typed money."""
    latest = latest_version(raw_orders, ["order_id"], ["updated_at", "ingested_at"],
                            rank_column="row_number_latest")
    return latest.select(
        "order_id", "customer_id", "product_id", "ordered_at",
        utc_date("ordered_at").alias("order_date"),
        "quantity",
        to_money("unit_price").alias("unit_price"),
        to_money("discount_amount").alias("discount_amount"),
        "status", "updated_at", "ingested_at", "row_number_latest",
    )


def bronze_events(raw_events: DataFrame) -> DataFrame:
    """Web events with lower-case name and source (not trimmed) and a UTC event date."""
    return raw_events.select(
        "event_id", "customer_id", "session_id",
        lower("event_name").alias("event_name"),
        "occurred_at",
        utc_date("occurred_at").alias("event_date"),
        lower("utm_source").alias("utm_source"),
        "loaded_at",
    )
