-- Visitors, buyers and converted customers per day.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
v AS (SELECT DISTINCT CAST(occurred_at AS DATE) AS d, customer_id FROM raw_events),
b AS (SELECT DISTINCT CAST(ordered_at AS DATE) AS d, customer_id FROM o WHERE status = 'completed'),
j AS (SELECT coalesce(v.d, b.d) AS d, v.customer_id AS vc, b.customer_id AS bc
      FROM v FULL OUTER JOIN b ON v.d = b.d AND v.customer_id = b.customer_id),
p AS (SELECT d, count(vc) AS vis, count(bc) AS buy, count(*) FILTER (WHERE vc IS NOT NULL AND bc IS NOT NULL) AS conv FROM j GROUP BY 1)
SELECT d AS activity_date, vis::BIGINT AS visitors, buy::BIGINT AS buyers, conv::BIGINT AS converted,
       CASE WHEN vis = 0 THEN NULL ELSE ((20000 * conv::HUGEINT + vis) // (2 * vis) / 10000)::DECIMAL(12,4) END AS conversion_rate
FROM p
