-- One profile per customer dimension row.
WITH b AS (SELECT customer_id, trim(full_name, ' ') AS full_name, upper(country) AS cc
           FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_customers) WHERE rn = 1),
dim AS (SELECT DISTINCT b.customer_id, b.full_name, coalesce(r.region, 'Unknown') AS region FROM b LEFT JOIN country_regions r ON b.cc = r.country_code),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
oa AS (SELECT customer_id, count(*) FILTER (WHERE status = 'completed') AS c, count(*) FILTER (WHERE status = 'refunded') AS r,
              sum(greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2)) FILTER (WHERE status = 'completed') AS rev,
              max(CAST(ordered_at AS DATE)) FILTER (WHERE status = 'completed') AS last_d FROM o GROUP BY 1),
wa AS (SELECT customer_id, count(DISTINCT session_id) AS s, count(*) AS n,
              arg_min(lower(utm_source), (occurred_at, event_id)) AS first_source FROM raw_events GROUP BY 1)
SELECT dim.customer_id, dim.full_name, dim.region, coalesce(c, 0)::BIGINT AS completed_orders, coalesce(r, 0)::BIGINT AS refunded_orders,
       coalesce(rev, 0)::DECIMAL(22,2) AS lifetime_revenue, last_d AS latest_order_date, coalesce(s, 0)::BIGINT AS sessions,
       coalesce(n, 0)::BIGINT AS events, first_source
FROM dim LEFT JOIN oa USING (customer_id) LEFT JOIN wa USING (customer_id)
