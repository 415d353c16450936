-- Every product version, cleaned.
SELECT product_id, trim(product_name, ' ') AS product_name, lower(trim(category, ' ')) AS category,
       unit_price::DECIMAL(12,2) AS unit_price, updated_at, ingested_at
FROM raw_products
