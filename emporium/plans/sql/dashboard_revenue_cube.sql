-- Completed orders, buyers and revenue for all combinations of month, region, category and segment.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
f AS (SELECT order_id, customer_id, product_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, quantity, unit_price, discount_amount,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
             coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'refunded', false) AS is_refunded, status, updated_at FROM o),
bc AS (SELECT customer_id, upper(country) AS cc FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_customers) WHERE rn = 1),
lk AS (SELECT country_code, min(region) AS region FROM country_regions WHERE country_code IS NOT NULL GROUP BY 1),
reg AS (SELECT customer_id, coalesce(lk.region, 'Unknown') AS region FROM bc LEFT JOIN lk ON bc.cc = lk.country_code),
lp AS (SELECT product_id, lower(trim(category, ' ')) AS category FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_products) WHERE rn = 1),
seg AS (SELECT customer_id, CASE WHEN sum(gross_revenue) >= 1000 THEN 'high_value' WHEN sum(gross_revenue) >= 300 THEN 'growth'
                                 ELSE 'new_or_low_activity' END AS customer_segment FROM f WHERE is_completed GROUP BY 1),
d AS (SELECT date_trunc('month', order_date)::DATE AS order_month, coalesce(reg.region, 'Unknown') AS region,
             coalesce(lp.category, 'unknown') AS category, customer_segment, customer_id, gross_revenue
      FROM f JOIN seg USING (customer_id) LEFT JOIN reg USING (customer_id) LEFT JOIN lp USING (product_id) WHERE is_completed)
SELECT order_month, region, category, customer_segment, count(*)::BIGINT AS completed_orders,
       count(DISTINCT customer_id)::BIGINT AS customers, sum(gross_revenue)::DECIMAL(22,2) AS gross_revenue
FROM d GROUP BY CUBE (order_month, region, category, customer_segment)
