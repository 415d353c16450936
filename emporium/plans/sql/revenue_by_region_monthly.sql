-- Completed orders, buyers and revenue per month and region.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
f AS (SELECT order_id, customer_id, product_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, quantity, unit_price, discount_amount,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
             coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'refunded', false) AS is_refunded, status, updated_at FROM o),
bc AS (SELECT customer_id, upper(country) AS cc FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_customers) WHERE rn = 1),
lk AS (SELECT country_code, min(region) AS region FROM country_regions WHERE country_code IS NOT NULL GROUP BY 1),
reg AS (SELECT customer_id, coalesce(lk.region, 'Unknown') AS region FROM bc LEFT JOIN lk ON bc.cc = lk.country_code)
SELECT date_trunc('month', order_date)::DATE AS order_month, coalesce(reg.region, 'Unknown') AS region,
       count(*)::BIGINT AS completed_orders, count(DISTINCT f.customer_id)::BIGINT AS customers,
       sum(gross_revenue)::DECIMAL(22,2) AS gross_revenue
FROM f LEFT JOIN reg USING (customer_id) WHERE is_completed GROUP BY 1, 2
