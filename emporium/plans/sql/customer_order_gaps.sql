-- Previous completed order of the same customer and the days between.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
f AS (SELECT order_id, customer_id, product_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, quantity, unit_price, discount_amount,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
             coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'refunded', false) AS is_refunded, status, updated_at FROM o)
SELECT order_id, customer_id, order_date,
       lag(order_id) OVER w AS previous_order_id,
       (order_date - lag(order_date) OVER w)::INT AS days_since_previous
FROM f WHERE is_completed
WINDOW w AS (PARTITION BY customer_id ORDER BY ordered_at, order_id)
