-- Completed and refunded orders and completed revenue per ISO week.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
f AS (SELECT order_id, customer_id, product_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, quantity, unit_price, discount_amount,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
             coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'refunded', false) AS is_refunded, status, updated_at FROM o)
SELECT date_trunc('week', order_date)::DATE AS week_start, isoyear(date_trunc('week', order_date))::INT AS iso_year,
       week(date_trunc('week', order_date))::INT AS iso_week,
       count(*) FILTER (WHERE is_completed)::BIGINT AS completed_orders,
       count(*) FILTER (WHERE is_refunded)::BIGINT AS refunded_orders,
       coalesce(sum(gross_revenue) FILTER (WHERE is_completed), 0)::DECIMAL(22,2) AS gross_revenue
FROM f WHERE is_completed OR is_refunded GROUP BY 1, 2, 3
