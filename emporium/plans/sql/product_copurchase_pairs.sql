-- Product pairs bought by one customer on one day, in at least three baskets.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
f AS (SELECT order_id, customer_id, product_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, quantity, unit_price, discount_amount,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
             coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'refunded', false) AS is_refunded, status, updated_at FROM o),
b AS (SELECT DISTINCT customer_id, order_date, product_id FROM f WHERE is_completed)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*)::BIGINT AS baskets
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.order_date = y.order_date AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
