-- Price changes between stored product versions.
WITH s AS (
  SELECT product_id, updated_at AS changed_at,
         lag(unit_price) OVER (PARTITION BY product_id ORDER BY updated_at, ingested_at) AS old_price,
         unit_price AS new_price FROM raw_products),
c AS (SELECT *, ((new_price - old_price) * 100)::HUGEINT AS a, (old_price * 100)::HUGEINT AS b FROM s
      WHERE old_price IS NOT NULL AND old_price <> new_price)
SELECT product_id, changed_at, old_price, new_price,
       CASE WHEN b = 0 THEN NULL
            ELSE (sign(a) * sign(b) * ((20000 * abs(a) + abs(b)) // (2 * abs(b))) / 10000)::DECIMAL(12,4) END AS change_ratio
FROM c
