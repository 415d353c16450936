-- First-time and returning buyers per day.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
f AS (SELECT order_id, customer_id, product_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, quantity, unit_price, discount_amount,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
             coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'refunded', false) AS is_refunded, status, updated_at FROM o),
d AS (SELECT DISTINCT customer_id, order_date FROM f WHERE is_completed),
fd AS (SELECT customer_id, min(order_date) AS first_day FROM d GROUP BY 1)
SELECT order_date, count(*)::BIGINT AS buyers, count(*) FILTER (WHERE order_date = first_day)::BIGINT AS new_buyers,
       count(*) FILTER (WHERE order_date <> first_day)::BIGINT AS returning_buyers
FROM d JOIN fd USING (customer_id) GROUP BY 1
