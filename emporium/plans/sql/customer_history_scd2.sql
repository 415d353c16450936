-- Customer versions with validity intervals.
WITH lk AS (SELECT country_code, min(region) AS region FROM country_regions WHERE country_code IS NOT NULL GROUP BY 1)
SELECT customer_id, trim(full_name, ' ') AS full_name, lower(trim(email, ' ')) AS email, upper(country) AS country_code,
       coalesce(lk.region, 'Unknown') AS region, trim(city, ' ') AS city, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at, ingested_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at, ingested_at) IS NULL AS is_current
FROM raw_customers LEFT JOIN lk ON upper(raw_customers.country) = lk.country_code
