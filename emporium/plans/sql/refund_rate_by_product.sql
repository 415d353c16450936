-- Refund share per product.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
f AS (SELECT order_id, customer_id, product_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, quantity, unit_price, discount_amount,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
             coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'refunded', false) AS is_refunded, status, updated_at FROM o),
p AS (SELECT product_id, count(*) FILTER (WHERE is_completed) AS c, count(*) FILTER (WHERE is_refunded) AS r
      FROM f WHERE is_completed OR is_refunded GROUP BY 1)
SELECT product_id, c::BIGINT AS completed_orders, r::BIGINT AS refunded_orders,
       ((20000 * r::HUGEINT + (c + r)) // (2 * (c + r)) / 10000)::DECIMAL(12,4) AS refund_rate
FROM p
