-- Values outside each column's accepted list.
WITH bronze_customers AS (
  SELECT customer_id, trim(full_name, ' ') AS full_name, lower(trim(email, ' ')) AS email, upper(country) AS country_code,
         trim(city, ' ') AS city, created_at, updated_at, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_customers) WHERE rn = 1),
bronze_products AS (
  SELECT product_id, trim(product_name, ' ') AS product_name, lower(trim(category, ' ')) AS category, unit_price, updated_at, ingested_at
  FROM raw_products),
bronze_orders AS (
  SELECT * EXCLUDE (rn), CAST(ordered_at AS DATE) AS order_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
bronze_events AS (
  SELECT event_id, customer_id, session_id, lower(event_name) AS event_name, occurred_at, lower(utm_source) AS utm_source FROM raw_events),
dim_customers AS (
  SELECT b.customer_id, b.full_name, b.country_code, coalesce(r.region, 'Unknown') AS region
  FROM bronze_customers b LEFT JOIN country_regions r ON b.country_code = r.country_code),
dim_products AS (SELECT product_id, category, unit_price, updated_at FROM bronze_products),
dim_dates AS (SELECT d::DATE AS date_day FROM generate_series(DATE '2026-04-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
fct_orders AS (
  SELECT order_id, customer_id, product_id, order_date, quantity, status,
         greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS gross_revenue,
         coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'refunded', false) AS is_refunded
  FROM bronze_orders),
fct_web_events AS (SELECT event_id, customer_id FROM raw_events),
customer_revenue_mart AS (
  SELECT d.customer_id, coalesce(sum(o.gross_revenue), 0)::DECIMAL(12,2) AS lifetime_revenue,
         CASE WHEN coalesce(sum(o.gross_revenue), 0) >= 1000 THEN 'high_value'
              WHEN coalesce(sum(o.gross_revenue), 0) >= 300 THEN 'growth' ELSE 'new_or_low_activity' END AS customer_segment
  FROM (SELECT DISTINCT * FROM dim_customers) d
  LEFT JOIN (SELECT * FROM fct_orders WHERE is_completed) o ON d.customer_id = o.customer_id
  GROUP BY d.customer_id, d.full_name, d.country_code, d.region),
daily_revenue_mart AS (
  SELECT c.date_day, coalesce(sum(f.gross_revenue) FILTER (WHERE f.is_completed), 0)::DECIMAL(12,2) AS gross_revenue
  FROM dim_dates c LEFT JOIN fct_orders f ON f.order_date = c.date_day
  WHERE c.date_day BETWEEN DATE '2026-04-01' AND DATE '2026-05-20' GROUP BY 1),
marketing_funnel_mart AS (
  SELECT utm_source FROM (SELECT session_id, min(utm_source) AS utm_source FROM bronze_events GROUP BY 1) GROUP BY 1)
SELECT 'bronze_customers' AS table_name, 'country_code' AS column_name, country_code AS bad_value, count(*)::BIGINT AS n FROM bronze_customers WHERE country_code IS NOT NULL AND country_code NOT IN ('BR', 'AR', 'US') GROUP BY country_code
UNION ALL SELECT 'bronze_orders' AS table_name, 'status' AS column_name, status AS bad_value, count(*)::BIGINT AS n FROM bronze_orders WHERE status IS NOT NULL AND status NOT IN ('completed', 'refunded', 'cancelled') GROUP BY status
UNION ALL SELECT 'fct_orders' AS table_name, 'status' AS column_name, status AS bad_value, count(*)::BIGINT AS n FROM fct_orders WHERE status IS NOT NULL AND status NOT IN ('completed', 'refunded', 'cancelled') GROUP BY status
UNION ALL SELECT 'bronze_events' AS table_name, 'event_name' AS column_name, event_name AS bad_value, count(*)::BIGINT AS n FROM bronze_events WHERE event_name IS NOT NULL AND event_name NOT IN ('page_view', 'product_view', 'add_to_cart', 'checkout_started', 'purchase') GROUP BY event_name
UNION ALL SELECT 'customer_revenue_mart' AS table_name, 'customer_segment' AS column_name, customer_segment AS bad_value, count(*)::BIGINT AS n FROM customer_revenue_mart WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ('high_value', 'growth', 'new_or_low_activity') GROUP BY customer_segment
