-- Status changes between stored order versions.
SELECT from_status, to_status, count(*)::BIGINT AS transitions, count(DISTINCT order_id)::BIGINT AS orders
FROM (SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, ingested_at) AS from_status,
             status AS to_status FROM raw_orders)
GROUP BY 1, 2
