-- Customer value mart.
WITH b AS (
  SELECT customer_id, trim(full_name, ' ') AS full_name, upper(country) AS country_code
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
        FROM raw_customers) WHERE rn = 1),
dim AS (
  SELECT DISTINCT b.customer_id, b.full_name, b.country_code, coalesce(r.region, 'Unknown') AS region
  FROM b LEFT JOIN country_regions r ON b.country_code = r.country_code),
o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
                 FROM raw_orders) WHERE rn = 1 AND status = 'completed'),
per AS (
  SELECT customer_id, count(*) AS n, sum(greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2)) AS rev,
         min(CAST(ordered_at AS DATE)) AS first_d, max(CAST(ordered_at AS DATE)) AS last_d
  FROM o GROUP BY customer_id),
j AS (SELECT dim.*, per.n, per.rev, per.first_d, per.last_d FROM dim LEFT JOIN per USING (customer_id))
SELECT customer_id, full_name, country_code, region, coalesce(n, 0)::BIGINT AS completed_orders,
       coalesce(rev, 0)::DECIMAL(12,2) AS lifetime_revenue, first_d AS first_order_date, last_d AS latest_order_date,
       dense_rank() OVER (ORDER BY rev DESC NULLS LAST)::BIGINT AS revenue_rank,
       CASE WHEN coalesce(rev, 0) >= 1000 THEN 'high_value' WHEN coalesce(rev, 0) >= 300 THEN 'growth'
            ELSE 'new_or_low_activity' END AS customer_segment
FROM j
