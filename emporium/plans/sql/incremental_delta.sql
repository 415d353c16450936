-- Latest order versions at or after the stored fact's newest updated_at (cut 2026-05-01 UTC).
WITH stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
                 FROM raw_orders WHERE ingested_at < TIMESTAMPTZ '2026-05-01 00:00:00+00') WHERE rn = 1),
mark AS (SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS m FROM stored),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
                 FROM raw_orders) WHERE rn = 1)
SELECT order_id, customer_id, product_id, ordered_at, CAST(ordered_at AS DATE) AS order_date, quantity,
       unit_price, discount_amount, status, updated_at, ingested_at, 1::BIGINT AS row_number_latest
FROM latest, mark WHERE updated_at >= mark.m
