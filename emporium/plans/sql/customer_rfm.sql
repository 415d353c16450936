-- Recency, frequency and monetary scores (as of 2026-06-01).
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
f AS (SELECT order_id, customer_id, product_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, quantity, unit_price, discount_amount,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
             coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'refunded', false) AS is_refunded, status, updated_at FROM o),
per AS (SELECT customer_id, (DATE '2026-06-01' - max(order_date))::INT AS recency_days, count(*)::BIGINT AS frequency,
               sum(gross_revenue)::DECIMAL(22,2) AS monetary FROM f WHERE is_completed GROUP BY 1),
n AS (SELECT count(*) AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
       (1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // n)::INT AS r_score,
       (1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // n)::INT AS f_score,
       (1 + (5 * (rank() OVER (ORDER BY monetary) - 1)) // n)::INT AS m_score
FROM per, n
