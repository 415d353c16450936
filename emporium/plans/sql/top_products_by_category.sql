-- Ten highest-revenue products per category.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
f AS (SELECT order_id, customer_id, product_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, quantity, unit_price, discount_amount,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
             coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'refunded', false) AS is_refunded, status, updated_at FROM o),
lp AS (SELECT product_id, lower(trim(category, ' ')) AS category FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_products) WHERE rn = 1),
pp AS (SELECT product_id, sum(gross_revenue)::DECIMAL(22,2) AS product_revenue FROM f WHERE is_completed GROUP BY 1),
r AS (SELECT coalesce(lp.category, 'unknown') AS category, pp.product_id, product_revenue FROM pp LEFT JOIN lp USING (product_id))
SELECT * FROM (SELECT category, product_id, product_revenue,
                      rank() OVER (PARTITION BY category ORDER BY product_revenue DESC)::BIGINT AS revenue_rank FROM r)
WHERE revenue_rank <= 10
