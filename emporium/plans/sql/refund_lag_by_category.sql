-- Exact discrete quantiles of the days from an order's first completed version to its first refund after it.
WITH done AS (SELECT order_id, min(updated_at) AS completed_at FROM raw_orders WHERE status = 'completed' GROUP BY 1),
refunds AS (SELECT r.order_id, d.completed_at, min(r.updated_at) AS refunded_at, arg_min(r.product_id, r.updated_at) AS product_id
            FROM raw_orders r JOIN done d USING (order_id) WHERE r.status = 'refunded' AND r.updated_at > d.completed_at GROUP BY 1, 2),
catalogue AS (SELECT product_id, lower(trim(category, ' ')) AS category
              FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_products) WHERE rn = 1),
lags AS (SELECT coalesce(c.category, 'unknown') AS category, epoch_us(refunded_at) - epoch_us(completed_at) AS lag
         FROM refunds LEFT JOIN catalogue c USING (product_id)),
placed AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY lag) AS place, count(*) OVER (PARTITION BY category) AS n FROM lags)
SELECT category, count(*) AS refunds,
       min(lag) FILTER (100 * place >= 50 * n) / 86400000000.0::DOUBLE AS median_days,
       min(lag) FILTER (100 * place >= 90 * n) / 86400000000.0::DOUBLE AS p90_days,
       min(lag) FILTER (100 * place >= 99 * n) / 86400000000.0::DOUBLE AS p99_days
FROM placed GROUP BY category
