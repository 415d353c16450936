-- Completed orders and revenue per day and category.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
f AS (SELECT order_id, customer_id, product_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, quantity, unit_price, discount_amount,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
             coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'refunded', false) AS is_refunded, status, updated_at FROM o),
lp AS (SELECT product_id, lower(trim(category, ' ')) AS category FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_products) WHERE rn = 1)
SELECT order_date, coalesce(lp.category, 'unknown') AS category, count(*)::BIGINT AS completed_orders,
       sum(gross_revenue)::DECIMAL(22,2) AS gross_revenue
FROM f LEFT JOIN lp USING (product_id) WHERE is_completed GROUP BY 1, 2
