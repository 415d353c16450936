-- Failure count of every source, bronze and silver check.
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
SELECT col0 AS table_name, col1 AS check_name, col2 AS column_name, col3::BIGINT AS failures FROM (
SELECT 'raw_customers', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM raw_customers
UNION ALL SELECT 'raw_customers', 'not_null', 'updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM raw_customers
UNION ALL SELECT 'bronze_customers', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM bronze_customers
UNION ALL SELECT 'bronze_customers', 'not_null', 'email', count(*) FILTER (WHERE email IS NULL) FROM bronze_customers
UNION ALL SELECT 'bronze_customers', 'unique', 'customer_id', (SELECT count(*) FROM (SELECT customer_id FROM bronze_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
UNION ALL SELECT 'bronze_customers', 'accepted_values', 'country_code', (SELECT count(DISTINCT country_code) FROM bronze_customers WHERE country_code IS NOT NULL AND country_code NOT IN ('BR', 'AR', 'US'))
UNION ALL SELECT 'bronze_products', 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM bronze_products
UNION ALL SELECT 'bronze_products', 'not_null', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM bronze_products
UNION ALL SELECT 'bronze_products', 'unique', 'product_id', (SELECT count(*) FROM (SELECT product_id FROM bronze_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))
UNION ALL SELECT 'bronze_products', 'non_negative', 'unit_price', count(*) FILTER (WHERE unit_price < 0) FROM bronze_products
UNION ALL SELECT 'bronze_orders', 'not_null', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM bronze_orders
UNION ALL SELECT 'bronze_orders', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM bronze_orders
UNION ALL SELECT 'bronze_orders', 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM bronze_orders
UNION ALL SELECT 'bronze_orders', 'unique', 'order_id', (SELECT count(*) FROM (SELECT order_id FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
UNION ALL SELECT 'bronze_orders', 'accepted_values', 'status', (SELECT count(DISTINCT status) FROM bronze_orders WHERE status IS NOT NULL AND status NOT IN ('completed', 'refunded', 'cancelled'))
UNION ALL SELECT 'bronze_events', 'not_null', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM bronze_events
UNION ALL SELECT 'bronze_events', 'unique', 'event_id', (SELECT count(*) FROM (SELECT event_id FROM bronze_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
UNION ALL SELECT 'bronze_events', 'accepted_values', 'event_name', (SELECT count(DISTINCT event_name) FROM bronze_events WHERE event_name IS NOT NULL AND event_name NOT IN ('page_view', 'product_view', 'add_to_cart', 'checkout_started', 'purchase'))
UNION ALL SELECT 'dim_customers', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customers
UNION ALL SELECT 'dim_customers', 'not_null', 'region', count(*) FILTER (WHERE region IS NULL) FROM dim_customers
UNION ALL SELECT 'dim_customers', 'unique', 'customer_id', (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_products', 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM dim_products
UNION ALL SELECT 'dim_products', 'not_null', 'category', count(*) FILTER (WHERE category IS NULL) FROM dim_products
UNION ALL SELECT 'dim_products', 'unique', 'product_id', (SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_dates', 'not_null', 'date_day', count(*) FILTER (WHERE date_day IS NULL) FROM dim_dates
UNION ALL SELECT 'dim_dates', 'unique', 'date_day', (SELECT count(*) FROM (SELECT date_day FROM dim_dates WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1))
UNION ALL SELECT 'fct_orders', 'not_null', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM fct_orders
UNION ALL SELECT 'fct_orders', 'not_null', 'gross_revenue', count(*) FILTER (WHERE gross_revenue IS NULL) FROM fct_orders
UNION ALL SELECT 'fct_orders', 'unique', 'order_id', (SELECT count(*) FROM (SELECT order_id FROM fct_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
UNION ALL SELECT 'fct_orders', 'relationships', 'customer_id', (SELECT count(*) FROM fct_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'fct_orders', 'relationships', 'product_id', (SELECT count(*) FROM fct_orders WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL))
UNION ALL SELECT 'fct_orders', 'non_negative', 'gross_revenue', count(*) FILTER (WHERE gross_revenue < 0) FROM fct_orders
UNION ALL SELECT 'fct_orders', 'accepted_values', 'status', (SELECT count(DISTINCT status) FROM fct_orders WHERE status IS NOT NULL AND status NOT IN ('completed', 'refunded', 'cancelled'))
UNION ALL SELECT 'fct_orders', 'row_rule', NULL, count(*) FILTER (WHERE is_completed AND quantity <= 0) FROM fct_orders
UNION ALL SELECT 'fct_web_events', 'not_null', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM fct_web_events
UNION ALL SELECT 'fct_web_events', 'unique', 'event_id', (SELECT count(*) FROM (SELECT event_id FROM fct_web_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
UNION ALL SELECT 'fct_web_events', 'relationships', 'customer_id', (SELECT count(*) FROM fct_web_events WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL))
) t(col0, col1, col2, col3)
