-- Latest order version with its UTC order date.
SELECT order_id, customer_id, product_id, ordered_at, CAST(ordered_at AS DATE) AS order_date, quantity,
       unit_price::DECIMAL(12,2) AS unit_price, discount_amount::DECIMAL(12,2) AS discount_amount,
       status, updated_at, ingested_at, 1::BIGINT AS row_number_latest
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
      FROM raw_orders)
WHERE rn = 1
