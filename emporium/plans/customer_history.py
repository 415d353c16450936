"""Customer history: validity intervals and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium import config
from emporium.functions.flags import flag
from emporium.functions.text import clean_lower, strip_spaces, upper
from emporium.operators.graph import connected_components
from emporium.operators.lookup import bounded_broadcast, least_per_key


def customer_history_scd2(raw_customers: DataFrame, country_regions: DataFrame) -> DataFrame:
    """Every cleaned customer version with the interval in which it was current."""
    lookup = least_per_key(country_regions, "country_code", "region")
    cleaned = raw_customers.select(
        "customer_id", strip_spaces("full_name").alias("full_name"), clean_lower("email").alias("email"),
        upper("country").alias("country_code"), strip_spaces("city").alias("city"),
        "updated_at", "ingested_at")
    w = Window.partitionBy("customer_id").orderBy("updated_at", "ingested_at")
    with_next = cleaned.withColumn("valid_to", F.lead("updated_at").over(w))
    joined = with_next.join(bounded_broadcast(lookup), "country_code", "left")
    return joined.select(
        "customer_id", "full_name", "email", "country_code",
        F.coalesce(F.col("region"), F.lit(config.UNKNOWN_REGION)).alias("region"),
        "city", F.col("updated_at").alias("valid_from"), "valid_to",
        flag(F.col("valid_to").isNull()).alias("is_current"))


def customer_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Group customer ids that ever shared a normalised email, transitively.

    Ids and emails form a bipartite graph; each email links its ids to the
    least of them (a star, never all pairs), and connected components over
    those links give the clusters.
    """
    emails = (raw_customers.select("customer_id", clean_lower("email").alias("email"))
              .where(F.col("email") != "").distinct())
    hub = emails.groupBy("email").agg(F.min("customer_id").alias("hub"))
    edges = (emails.join(hub, "email").where(F.col("customer_id") != F.col("hub"))
             .select(F.col("customer_id").alias("src"), F.col("hub").alias("dst")))
    vertices = raw_customers.select(F.col("customer_id").alias("id")).distinct()
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size")
