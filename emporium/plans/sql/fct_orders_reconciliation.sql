-- Orders where the incremental fact (cut 2026-05-01 UTC) and a full rebuild differ.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
stored AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
                          FROM raw_orders WHERE ingested_at < TIMESTAMPTZ '2026-05-01 00:00:00+00') WHERE rn = 1),
mark AS (SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS m FROM stored),
delta AS (SELECT latest.* FROM latest, mark WHERE updated_at >= mark.m),
inc AS (SELECT * FROM delta UNION ALL SELECT * FROM stored WHERE order_id NOT IN (SELECT order_id FROM delta))
SELECT coalesce(a.order_id, b.order_id) AS order_id, a.status AS incremental_status, a.updated_at AS incremental_updated_at,
       b.status AS full_status, b.updated_at AS full_updated_at
FROM inc a FULL OUTER JOIN latest b ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL
   OR (a.customer_id, a.product_id, a.ordered_at, a.quantity, a.unit_price, a.discount_amount, a.status, a.updated_at)
      IS DISTINCT FROM (b.customer_id, b.product_id, b.ordered_at, b.quantity, b.unit_price, b.discount_amount, b.status, b.updated_at)
