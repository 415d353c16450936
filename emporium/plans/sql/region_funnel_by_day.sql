-- Funnel step totals per session day and customer region.
WITH s AS (
  SELECT session_id, min(customer_id) AS customer_id, CAST(min(occurred_at) AS DATE) AS d,
         count(*) FILTER (WHERE lower(event_name) = 'page_view') AS pv,
         count(*) FILTER (WHERE lower(event_name) = 'product_view') AS prv,
         count(*) FILTER (WHERE lower(event_name) = 'add_to_cart') AS atc,
         count(*) FILTER (WHERE lower(event_name) = 'checkout_started') AS co,
         count(*) FILTER (WHERE lower(event_name) = 'purchase') AS pu
  FROM raw_events GROUP BY 1),
bc AS (SELECT customer_id, upper(country) AS cc FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_customers) WHERE rn = 1),
lk AS (SELECT country_code, min(region) AS region FROM country_regions WHERE country_code IS NOT NULL GROUP BY 1),
reg AS (SELECT customer_id, coalesce(lk.region, 'Unknown') AS region FROM bc LEFT JOIN lk ON bc.cc = lk.country_code)
SELECT d AS session_date, coalesce(reg.region, 'Unknown') AS region, count(*)::BIGINT AS sessions,
       sum(pv)::BIGINT AS page_views, sum(prv)::BIGINT AS product_views, sum(atc)::BIGINT AS add_to_carts,
       sum(co)::BIGINT AS checkouts, sum(pu)::BIGINT AS purchases
FROM s LEFT JOIN reg USING (customer_id) GROUP BY 1, 2
