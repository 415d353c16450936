-- Stored fact (ingested before 2026-05-01 UTC) upserted with the high-water-mark delta.
WITH stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
                 FROM raw_orders WHERE ingested_at < TIMESTAMPTZ '2026-05-01 00:00:00+00') WHERE rn = 1),
mark AS (SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS m FROM stored),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
                 FROM raw_orders) WHERE rn = 1),
delta AS (SELECT latest.* FROM latest, mark WHERE updated_at >= mark.m),
merged AS (
  SELECT * FROM delta
  UNION ALL
  SELECT * FROM stored WHERE order_id NOT IN (SELECT order_id FROM delta))
SELECT order_id, customer_id, product_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, quantity,
       unit_price, discount_amount,
       greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
       coalesce(status = 'completed', false) AS is_completed,
       coalesce(status = 'refunded', false) AS is_refunded,
       status, updated_at
FROM merged
