-- Daily completed and refunded counts and completed revenue, each order by its latest version.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1)
SELECT CAST(ordered_at AS DATE) AS order_date,
       count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed_orders,
       count(*) FILTER (WHERE status = 'refunded')::BIGINT AS refunded_orders,
       coalesce(sum(greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2)) FILTER (WHERE status = 'completed'), 0)::DECIMAL(22,2) AS gross_revenue
FROM o WHERE status IN ('completed', 'refunded') GROUP BY 1
