-- Every null in the incoming batches, one row per distinct feed row and null column.
WITH c AS (SELECT *, count(*) AS n FROM customer_feed GROUP BY ALL),
p AS (SELECT *, count(*) AS n FROM product_feed GROUP BY ALL),
o AS (SELECT *, count(*) AS n FROM order_feed GROUP BY ALL),
e AS (SELECT *, count(*) AS n FROM event_feed GROUP BY ALL)
SELECT 'raw_customers' AS table_name, col AS column_name, customer_id AS row_key, n::BIGINT AS occurrences
FROM c, (VALUES ('customer_id'), ('full_name'), ('email'), ('country'), ('city'), ('created_at'), ('updated_at')) v(col)
WHERE (col = 'customer_id' AND customer_id IS NULL) OR (col = 'full_name' AND full_name IS NULL) OR (col = 'email' AND email IS NULL)
   OR (col = 'country' AND country IS NULL) OR (col = 'city' AND city IS NULL) OR (col = 'created_at' AND created_at IS NULL)
   OR (col = 'updated_at' AND updated_at IS NULL)
UNION ALL
SELECT 'raw_products', col, product_id, n
FROM p, (VALUES ('product_id'), ('product_name'), ('category'), ('unit_price'), ('updated_at')) v(col)
WHERE (col = 'product_id' AND product_id IS NULL) OR (col = 'product_name' AND product_name IS NULL)
   OR (col = 'category' AND category IS NULL) OR (col = 'unit_price' AND unit_price IS NULL) OR (col = 'updated_at' AND updated_at IS NULL)
UNION ALL
SELECT 'raw_orders', col, order_id, n
FROM o, (VALUES ('order_id'), ('customer_id'), ('product_id'), ('ordered_at'), ('quantity'), ('unit_price'), ('discount_amount'),
                ('status'), ('updated_at')) v(col)
WHERE (col = 'order_id' AND order_id IS NULL) OR (col = 'customer_id' AND customer_id IS NULL) OR (col = 'product_id' AND product_id IS NULL)
   OR (col = 'ordered_at' AND ordered_at IS NULL) OR (col = 'quantity' AND quantity IS NULL) OR (col = 'unit_price' AND unit_price IS NULL)
   OR (col = 'discount_amount' AND discount_amount IS NULL) OR (col = 'status' AND status IS NULL) OR (col = 'updated_at' AND updated_at IS NULL)
UNION ALL
SELECT 'raw_events', col, event_id, n
FROM e, (VALUES ('event_id'), ('customer_id'), ('session_id'), ('event_name'), ('occurred_at'), ('utm_source'), ('loaded_at')) v(col)
WHERE (col = 'event_id' AND event_id IS NULL) OR (col = 'customer_id' AND customer_id IS NULL) OR (col = 'session_id' AND session_id IS NULL)
   OR (col = 'event_name' AND event_name IS NULL) OR (col = 'occurred_at' AND occurred_at IS NULL) OR (col = 'utm_source' AND utm_source IS NULL)
   OR (col = 'loaded_at' AND loaded_at IS NULL)
