"""Order analytics over the order fact and the product catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium import config
from emporium.functions.dates import iso_week_year, month_start, seconds_between, week_start
from emporium.functions.flags import bands
from emporium.functions.money import decimal_ratio, order_value, ratio
from emporium.operators.lookup import bounded_broadcast, least_per_key
from emporium.operators.ordered import previous_value, with_adaptive_bucket
from emporium.operators.rank import global_rank
from emporium.plans.bronze import clean_products
from emporium.schemas import MONEY_SUM

BASKET_BLOCK = 256  # products of a basket that are paired in one go


def completed(fct_orders: DataFrame) -> DataFrame:
    return fct_orders.where(F.col("is_completed"))


def latest_product_versions(raw_products: DataFrame) -> DataFrame:
    """Current catalogue: the latest cleaned version of each product and its version count."""
    cleaned = clean_products(raw_products)
    w = Window.partitionBy("product_id")
    newest = w.orderBy(F.col("updated_at").desc(), F.col("ingested_at").desc(),
                       "product_name", "category", "unit_price")
    return (cleaned.withColumn("versions", F.count(F.lit(1)).over(w))
            .withColumn("__rn", F.row_number().over(newest))
            .where(F.col("__rn") == 1)
            .select("product_id", "product_name", "category", "unit_price", "updated_at",
                    F.col("versions").cast("long").alias("versions")))


def _category_of(per_product: DataFrame, catalogue: DataFrame) -> DataFrame:
    cats = catalogue.select("product_id", F.col("category").alias("__cat"))
    return (per_product.join(cats, "product_id", "left")
            .withColumn("category", F.coalesce(F.col("__cat"), F.lit(config.UNKNOWN_CATEGORY)))
            .drop("__cat"))


def revenue_by_category_daily(fct_orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Completed orders and revenue per day and product category.

    Orders are first reduced to one row per (day, product), so the join with
    the catalogue sees days × products rows rather than every order.
    """
    per_product = (completed(fct_orders).groupBy("order_date", "product_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("gross_revenue").alias("rev")))
    return (_category_of(per_product, catalogue)
            .groupBy("order_date", "category")
            .agg(F.sum("n").cast("long").alias("completed_orders"),
                 F.sum("rev").cast(MONEY_SUM).alias("gross_revenue")))


def customer_regions(bronze_customers: DataFrame, country_regions: DataFrame) -> DataFrame:
    """One region per customer: the least region of its country code, else 'Unknown'."""
    lookup = least_per_key(country_regions, "country_code", "region")
    joined = bronze_customers.select("customer_id", "country_code").join(
        bounded_broadcast(lookup), "country_code", "left")
    return joined.select("customer_id",
                         F.coalesce(F.col("region"), F.lit(config.UNKNOWN_REGION)).alias("region"))


def revenue_by_region_monthly(fct_orders: DataFrame, regions: DataFrame) -> DataFrame:
    """Completed orders, buying customers and revenue per month and customer region.

    Orders are reduced to one row per (month, customer) first; each such row
    is one distinct buying customer, so no distinct count is needed later.
    """
    per_customer = (completed(fct_orders)
                    .groupBy(month_start("order_date").alias("order_month"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("gross_revenue").alias("rev")))
    with_region = (per_customer.join(regions, "customer_id", "left")
                   .withColumn("region", F.coalesce(F.col("region"), F.lit(config.UNKNOWN_REGION))))
    return (with_region.groupBy("order_month", "region")
            .agg(F.sum("n").cast("long").alias("completed_orders"),
                 F.count(F.lit(1)).alias("customers"),
                 F.sum("rev").cast(MONEY_SUM).alias("gross_revenue")))


def revenue_cube(fct_orders: DataFrame, catalogue: DataFrame, regions: DataFrame) -> DataFrame:
    """Completed orders, buyers and revenue by month, region, category and segment, with every total.

    A null attribute stands for all of its values.  A customer has one region and
    one segment, so months and categories are totalled per customer first; each
    such row is one buyer, and regions and segments are then totalled by plain
    sums.  No distinct count spreads over the orders.
    """
    sold = (completed(fct_orders).groupBy("customer_id", "product_id", month_start("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("gross_revenue").alias("rev")))
    customer, month, category = F.col("customer_id"), F.col("order_month"), F.col("category")
    buyers = (_category_of(sold, catalogue)
              .groupingSets([[customer, month, category], [customer, month], [customer, category], [customer]],
                            customer, month, category)
              .agg(F.sum("n").alias("n"), F.sum("rev").alias("rev"), F.grouping_id().alias("totalled")))
    segments = sold.groupBy("customer_id").agg(F.sum("rev").alias("spent")).select(
        "customer_id", bands(F.col("spent"), config.SEGMENT_BANDS, config.SEGMENT_DEFAULT).alias("customer_segment"))
    placed = (buyers.join(segments, "customer_id").join(regions, "customer_id", "left")
              .withColumn("region", F.coalesce("region", F.lit(config.UNKNOWN_REGION))))
    region, segment = F.col("region"), F.col("customer_segment")
    by = [F.col("totalled"), month, category]
    return (placed.groupingSets([[*by, region, segment], [*by, region], [*by, segment], by], *by, region, segment)
            .agg(F.sum("n").cast("long").alias("completed_orders"), F.count(F.lit(1)).alias("customers"),
                 F.sum("rev").cast(MONEY_SUM).alias("gross_revenue"))
            .select("order_month", "region", "category", "customer_segment", "completed_orders", "customers", "gross_revenue"))


def weekly_revenue_iso(fct_orders: DataFrame) -> DataFrame:
    """Completed and refunded orders and completed revenue per ISO week."""
    rows = fct_orders.where(F.col("is_completed") | F.col("is_refunded"))
    weekly = rows.groupBy(week_start("order_date").alias("week_start")).agg(
        F.count_if(F.col("is_completed")).alias("completed_orders"),
        F.count_if(F.col("is_refunded")).alias("refunded_orders"),
        F.sum(F.when(F.col("is_completed"), F.col("gross_revenue"))).alias("rev"))
    return weekly.select(
        "week_start",
        iso_week_year("week_start").alias("iso_year"),
        F.weekofyear("week_start").cast("int").alias("iso_week"),
        "completed_orders", "refunded_orders",
        F.coalesce(F.col("rev"), F.lit(0)).cast(MONEY_SUM).alias("gross_revenue"))


def top_products_by_category(fct_orders: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue products per category (ties at the boundary all kept).

    ``rank() <= k`` is planned with a group limit before the shuffle, so each
    task forwards only its own top rows per category.
    """
    per_product = (completed(fct_orders).groupBy("product_id")
                   .agg(F.sum("gross_revenue").cast(MONEY_SUM).alias("product_revenue")))
    with_cat = _category_of(per_product, catalogue)
    w = Window.partitionBy("category").orderBy(F.col("product_revenue").desc())
    return (with_cat.withColumn("revenue_rank", F.rank().over(w))
            .where(F.col("revenue_rank") <= k)
            .select("category", "product_id", "product_revenue",
                    F.col("revenue_rank").cast("long").alias("revenue_rank")))


def customer_rfm(fct_orders: DataFrame, as_of: dt.date = config.RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for every customer with a completed order.

    A score is 1 + floor(5 × share of customers strictly worse); the shares
    come from global ranks computed range by range, never in one task.
    """
    per = (completed(fct_orders).groupBy("customer_id")
           .agg(F.max("order_date").alias("latest"), F.count(F.lit(1)).alias("frequency"),
                F.sum("gross_revenue").cast(MONEY_SUM).alias("monetary"))
           .withColumn("recency_days", F.datediff(F.lit(as_of), F.col("latest")).cast("int")))
    n = per.count()
    per = global_rank(per, "frequency", "__f", descending=False, dense=False)
    per = global_rank(per, "monetary", "__m", descending=False, dense=False)
    per = global_rank(per, "recency_days", "__r", descending=True, dense=False)

    def score(rank_col):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.lit(max(n, 1)))).cast("int")

    return per.select("customer_id", "recency_days", F.col("frequency").cast("long").alias("frequency"),
                      "monetary", score("__r").alias("r_score"), score("__f").alias("f_score"),
                      score("__m").alias("m_score"))


def cohort_retention_monthly(fct_orders: DataFrame) -> DataFrame:
    """Of customers first buying in a month, how many buy in each later month."""
    active = (completed(fct_orders)
              .select("customer_id", month_start("order_date").alias("month")).distinct())
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months_since = (F.months_between(F.col("month"), F.col("cohort_month"))).cast("int")
    activity = (with_cohort.groupBy("cohort_month", months_since.alias("months_since"))
                .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = (activity.where(F.col("months_since") == 0)
             .select("cohort_month", F.col("active_customers").alias("cohort_size")))
    return activity.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size")


def refund_rate_by_product(fct_orders: DataFrame) -> DataFrame:
    """Refunded orders as a share of completed plus refunded orders, per product."""
    per = (fct_orders.where(F.col("is_completed") | F.col("is_refunded"))
           .groupBy("product_id")
           .agg(F.count_if(F.col("is_completed")).alias("completed_orders"),
                F.count_if(F.col("is_refunded")).alias("refunded_orders")))
    return per.withColumn("refund_rate", ratio(F.col("refunded_orders"),
                                               F.col("completed_orders") + F.col("refunded_orders")))


def product_copurchase_pairs(fct_orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Pairs of products one customer bought (completed) on the same day, with basket counts.

    Only products found in at least ``min_baskets`` baskets can form a
    reported pair, and only baskets with two such products yield pairs, so
    both are pruned first.  A basket's products are dealt into blocks of about
    ``BASKET_BLOCK``, one for most baskets, and each pair of blocks is joined on
    its own: a shared account's huge day is spread over many tasks.
    """
    basket = ["customer_id", "order_date"]
    items = completed(fct_orders).select(*basket, "product_id").distinct()
    frequent = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("b"))
                .where(F.col("b") >= min_baskets).select("product_id"))
    items = items.join(frequent, "product_id", "left_semi")
    blocks = (items.groupBy(*basket).agg(F.count(F.lit(1)).alias("size")).where("size >= 2")
              .select(*basket, F.ceil(F.col("size") / BASKET_BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks"))
    dealt = (items.join(blocks, basket).withColumn("own", own)
             .select(*basket, "product_id", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    cell = [*basket, "low", "high"]
    a = dealt.select(*cell, F.col("product_id").alias("product_a"), F.col("own").alias("own_a"))
    b = dealt.select(*cell, F.col("product_id").alias("product_b"), F.col("own").alias("own_b"))
    # Products of one block meet only where the block is paired with itself.
    pairs = a.join(b, cell).where((F.col("product_a") < F.col("product_b"))
                                  & ((F.col("low") == F.col("high")) | (F.col("own_a") != F.col("own_b"))))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
            .where(F.col("baskets") >= min_baskets))


def customer_order_gaps(fct_orders: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Each completed order with the customer's previous completed order and the days between.

    The previous order is found in day slices per customer, so a customer
    with a large share of the orders is spread over many tasks.
    """
    rows = with_adaptive_bucket(completed(fct_orders).select(
        "order_id", "customer_id", "order_date", "ordered_at",
        F.struct("order_id", "order_date").alias("__me")), ["customer_id"], "ordered_at", seconds=bucket_seconds)
    prev = previous_value(rows, ["customer_id"], [F.col("ordered_at"), F.col("order_id")],
                          "__slice", "__me", "__prev")
    return prev.select(
        "order_id", "customer_id", "order_date",
        F.col("__prev.order_id").alias("previous_order_id"),
        F.datediff(F.col("order_date"), F.col("__prev.order_date")).cast("int").alias("days_since_previous"))


def discount_floor_orders(fct_orders: DataFrame) -> DataFrame:
    """Per order day, orders whose discount exceeded their value, and by how much in total."""
    value = order_value("quantity", "unit_price")
    floored = fct_orders.where(value - F.col("discount_amount") < 0)
    return floored.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("floored_orders"),
        F.sum(F.col("discount_amount") - value).cast(MONEY_SUM).alias("excess_discount"))


def new_vs_returning_daily(fct_orders: DataFrame) -> DataFrame:
    """Per day, buying customers split into first-time and returning."""
    days = completed(fct_orders).select("customer_id", "order_date").distinct()
    first = days.withColumn("__first", F.min("order_date").over(Window.partitionBy("customer_id")))
    per_day = first.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("order_date") == F.col("__first")).alias("new_buyers"))
    return per_day.withColumn("returning_buyers", F.col("buyers") - F.col("new_buyers"))


def order_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Counts of each status change from one stored order version to the next."""
    w = Window.partitionBy("order_id").orderBy("updated_at", "ingested_at")
    steps = raw_orders.select("order_id", F.lag("status").over(w).alias("from_status"),
                              F.col("status").alias("to_status"))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("order_id").alias("orders"))


def late_arriving_orders(raw_orders: DataFrame) -> DataFrame:
    """Per load day: rows loaded, rows loaded over a day after their change, worst delay."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("updated_at")
    return raw_orders.groupBy(F.to_date("ingested_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(lag_us > F.lit(24 * 3600 * 1_000_000)).alias("late_rows"),
        F.max(seconds_between("ingested_at", "updated_at")).alias("max_lag_seconds"))


def product_price_changes(raw_products: DataFrame) -> DataFrame:
    """Every change of a product's price from one stored version to the next."""
    w = Window.partitionBy("product_id").orderBy("updated_at", "ingested_at")
    steps = raw_products.select("product_id", F.col("updated_at").alias("changed_at"),
                                F.lag("unit_price").over(w).alias("old_price"),
                                F.col("unit_price").alias("new_price"))
    changed = steps.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    return changed.select(
        "product_id", "changed_at", F.col("old_price").cast("decimal(12,2)").alias("old_price"),
        F.col("new_price").cast("decimal(12,2)").alias("new_price"),
        decimal_ratio(F.col("new_price") - F.col("old_price"), F.col("old_price")).alias("change_ratio"))


def fct_orders_reconciliation(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Orders where the incrementally refreshed fact and a full rebuild differ."""
    cols = [c for c in full.columns if c != "order_id"]
    a = incremental.select("order_id", F.struct(*cols).alias("__a"))
    b = full.select("order_id", F.struct(*cols).alias("__b"))
    j = a.join(b, "order_id", "full_outer")
    differ = j.where(~F.col("__a").eqNullSafe(F.col("__b")))
    return differ.select(
        "order_id",
        F.col("__a.status").alias("incremental_status"), F.col("__a.updated_at").alias("incremental_updated_at"),
        F.col("__b.status").alias("full_status"), F.col("__b.updated_at").alias("full_updated_at"))


def late_order_corrections(raw_orders: DataFrame) -> DataFrame:
    """Per load day: order versions the incremental refresh would miss.

    A daily incremental refresh keeps versions changed at or after the newest
    ``updated_at`` loaded on earlier days (its high-water mark).  A version
    loaded on day d whose ``updated_at`` is below that mark never reaches the
    incremental fact until a full build.  The running mark is computed over
    one row per load day (a bounded series) and joined back to the versions.
    """
    loads = raw_orders.select("order_id", "updated_at", F.to_date("ingested_at").alias("load_date"))
    daily = loads.groupBy("load_date").agg(F.max("updated_at").alias("__newest"))
    w = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = daily.select("load_date", F.max("__newest").over(w).alias("mark"))
    flagged = loads.join(marks, "load_date").withColumn(
        "__missed", F.col("mark").isNotNull() & (F.col("updated_at") < F.col("mark")))
    return flagged.groupBy("load_date", "mark").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("__missed").alias("missed_versions"),
        F.countDistinct(F.when(F.col("__missed"), F.col("order_id"))).alias("missed_orders"))


def customer_lifetime_curve(fct_orders: DataFrame) -> DataFrame:
    """Lifetime value curves: completed revenue of each monthly cohort by months since first purchase.

    A customer's cohort is the month of their first completed order.  Per
    (cohort, months since): the month's revenue from cohort members, the
    cumulative revenue up to that month, and the cumulative revenue per
    cohort member (rounded half away from zero to cents).  Revenue is first
    reduced to one row per (customer, month), so a customer with a large
    share of the orders is folded map-side; the cumulative sum runs over one
    row per month of a cohort.
    """
    monthly = (completed(fct_orders)
               .groupBy("customer_id", month_start("order_date").alias("month"))
               .agg(F.sum("gross_revenue").alias("rev")))
    with_cohort = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months_since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    curve = (with_cohort.groupBy("cohort_month", months_since.alias("months_since"))
             .agg(F.sum("rev").cast(MONEY_SUM).alias("revenue"),
                  F.count(F.lit(1)).alias("__active")))
    sizes = (curve.where(F.col("months_since") == 0)
             .select("cohort_month", F.col("__active").alias("cohort_size")))
    w = (Window.partitionBy("cohort_month").orderBy("months_since")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = F.sum("revenue").over(w).cast(MONEY_SUM)
    return (curve.join(sizes, "cohort_month")
            .withColumn("cumulative_revenue", cumulative)
            .select("cohort_month", "months_since", F.col("cohort_size").cast("long").alias("cohort_size"),
                    "revenue", "cumulative_revenue",
                    F.try_divide(F.col("cumulative_revenue"), F.col("cohort_size"))
                    .cast("decimal(12,2)").alias("cumulative_revenue_per_customer")))
