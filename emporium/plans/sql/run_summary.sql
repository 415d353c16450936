-- Counts for the ledger's most recent run.
WITH b AS (SELECT customer_id, upper(country) AS cc FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_customers) WHERE rn = 1),
mart AS (SELECT DISTINCT b.customer_id, coalesce(r.region, 'Unknown') AS region FROM b LEFT JOIN country_regions r ON b.cc = r.country_code)
SELECT (SELECT run_id FROM pipeline_runs ORDER BY created_at DESC, run_id DESC LIMIT 1) AS run_id,
       (SELECT count(*) FROM raw_orders)::BIGINT AS raw_orders,
       (SELECT count(DISTINCT order_id) FROM raw_orders)::BIGINT AS fact_orders,
       (SELECT count(*) FROM mart)::BIGINT AS mart_customers
