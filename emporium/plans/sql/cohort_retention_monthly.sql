-- Monthly cohort retention.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
f AS (SELECT order_id, customer_id, product_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, quantity, unit_price, discount_amount,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
             coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'refunded', false) AS is_refunded, status, updated_at FROM o),
act AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM f WHERE is_completed),
coh AS (SELECT customer_id, min(m) AS c FROM act GROUP BY 1),
sz AS (SELECT c, count(*) AS s FROM coh GROUP BY 1)
SELECT coh.c AS cohort_month, datediff('month', coh.c, act.m)::INT AS months_since,
       count(*)::BIGINT AS active_customers, any_value(sz.s)::BIGINT AS cohort_size
FROM act JOIN coh USING (customer_id) JOIN sz ON sz.c = coh.c GROUP BY 1, 2
