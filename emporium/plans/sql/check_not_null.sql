-- Null rows per not-null check of the warehouse.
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
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS failures FROM raw_customers
UNION ALL SELECT 'raw_customers' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL)::BIGINT AS failures FROM raw_customers
UNION ALL SELECT 'bronze_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS failures FROM bronze_customers
UNION ALL SELECT 'bronze_customers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL)::BIGINT AS failures FROM bronze_customers
UNION ALL SELECT 'bronze_products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS failures FROM bronze_products
UNION ALL SELECT 'bronze_products' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL)::BIGINT AS failures FROM bronze_products
UNION ALL SELECT 'bronze_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS failures FROM bronze_orders
UNION ALL SELECT 'bronze_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS failures FROM bronze_orders
UNION ALL SELECT 'bronze_orders' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS failures FROM bronze_orders
UNION ALL SELECT 'bronze_events' AS table_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS failures FROM bronze_events
UNION ALL SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS failures FROM dim_customers
UNION ALL SELECT 'dim_customers' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL)::BIGINT AS failures FROM dim_customers
UNION ALL SELECT 'dim_products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS failures FROM dim_products
UNION ALL SELECT 'dim_products' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL)::BIGINT AS failures FROM dim_products
UNION ALL SELECT 'dim_dates' AS table_name, 'date_day' AS column_name, count(*) FILTER (WHERE date_day IS NULL)::BIGINT AS failures FROM dim_dates
UNION ALL SELECT 'fct_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS failures FROM fct_orders
UNION ALL SELECT 'fct_orders' AS table_name, 'gross_revenue' AS column_name, count(*) FILTER (WHERE gross_revenue IS NULL)::BIGINT AS failures FROM fct_orders
UNION ALL SELECT 'fct_web_events' AS table_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS failures FROM fct_web_events
UNION ALL SELECT 'customer_revenue_mart' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS failures FROM customer_revenue_mart
UNION ALL SELECT 'customer_revenue_mart' AS table_name, 'lifetime_revenue' AS column_name, count(*) FILTER (WHERE lifetime_revenue IS NULL)::BIGINT AS failures FROM customer_revenue_mart
UNION ALL SELECT 'daily_revenue_mart' AS table_name, 'date_day' AS column_name, count(*) FILTER (WHERE date_day IS NULL)::BIGINT AS failures FROM daily_revenue_mart
UNION ALL SELECT 'daily_revenue_mart' AS table_name, 'gross_revenue' AS column_name, count(*) FILTER (WHERE gross_revenue IS NULL)::BIGINT AS failures FROM daily_revenue_mart
UNION ALL SELECT 'marketing_funnel_mart' AS table_name, 'utm_source' AS column_name, count(*) FILTER (WHERE utm_source IS NULL)::BIGINT AS failures FROM marketing_funnel_mart
