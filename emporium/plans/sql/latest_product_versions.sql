-- Latest cleaned version of each product with its version count.
SELECT product_id, trim(product_name, ' ') AS product_name, lower(trim(category, ' ')) AS category,
       unit_price, updated_at, n::BIGINT AS versions
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, ingested_at DESC) AS rn,
             count(*) OVER (PARTITION BY product_id) AS n FROM raw_products)
WHERE rn = 1
