-- Customer dimension with region.
WITH b AS (
  SELECT customer_id, trim(full_name, ' ') AS full_name, lower(trim(email, ' ')) AS email,
         upper(country) AS country_code, trim(city, ' ') AS city, created_at, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
        FROM raw_customers) WHERE rn = 1)
SELECT b.customer_id, b.full_name, b.email, b.country_code, coalesce(r.region, 'Unknown') AS region,
       b.city, b.created_at, b.updated_at
FROM b LEFT JOIN country_regions r ON b.country_code = r.country_code
