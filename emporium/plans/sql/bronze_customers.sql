-- Latest customer version, cleaned.
SELECT customer_id, trim(full_name, ' ') AS full_name, lower(trim(email, ' ')) AS email,
       upper(country) AS country_code, trim(city, ' ') AS city,
       created_at, updated_at, ingested_at, 1::BIGINT AS row_number_latest
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
      FROM raw_customers)
WHERE rn = 1
