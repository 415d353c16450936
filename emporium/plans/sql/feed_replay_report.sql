-- Per feed: rows equal to stored ones, rows that contradict them, keys repeated within the feed, and late versions.
WITH c AS (
  SELECT f.*, s.customer_id IS NOT NULL AS stored,
         coalesce(f.full_name = s.full_name AND f.email = s.email AND f.country = s.country AND f.city = s.city AND f.created_at = s.created_at, false) AS same,
         f.updated_at < (SELECT max(updated_at) FROM raw_customers) AS late,
         f.updated_at < (SELECT max(updated_at) FROM raw_customers r WHERE r.customer_id = f.customer_id) AS outdated
  FROM customer_feed f LEFT JOIN (SELECT DISTINCT * EXCLUDE (ingested_at) FROM raw_customers) s USING (customer_id, updated_at)),
p AS (
  SELECT f.*, s.product_id IS NOT NULL AS stored,
         coalesce(f.product_name = s.product_name AND f.category = s.category AND f.unit_price = s.unit_price, false) AS same,
         f.updated_at < (SELECT max(updated_at) FROM raw_products) AS late,
         f.updated_at < (SELECT max(updated_at) FROM raw_products r WHERE r.product_id = f.product_id) AS outdated
  FROM product_feed f LEFT JOIN (SELECT DISTINCT * EXCLUDE (ingested_at) FROM raw_products) s USING (product_id, updated_at)),
o AS (
  SELECT f.*, s.order_id IS NOT NULL AS stored,
         coalesce(f.customer_id = s.customer_id AND f.product_id = s.product_id AND f.ordered_at = s.ordered_at AND f.quantity = s.quantity
                  AND f.unit_price = s.unit_price AND f.discount_amount = s.discount_amount AND f.status = s.status, false) AS same,
         f.updated_at < (SELECT max(updated_at) FROM raw_orders) AS late,
         f.updated_at < (SELECT max(updated_at) FROM raw_orders r WHERE r.order_id = f.order_id) AS outdated
  FROM order_feed f LEFT JOIN (SELECT DISTINCT * EXCLUDE (ingested_at) FROM raw_orders) s USING (order_id, updated_at)),
e AS (
  SELECT f.*, s.event_id IS NOT NULL AS stored,
         coalesce(f.customer_id = s.customer_id AND f.session_id = s.session_id AND f.event_name = s.event_name
                  AND f.occurred_at = s.occurred_at AND f.utm_source = s.utm_source, false) AS same
  FROM event_feed f LEFT JOIN (SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_events) s USING (event_id))
SELECT 'customer_feed' AS feed, count(*) AS feed_rows, count(*) FILTER (stored AND same) AS replayed_rows, count(*) FILTER (stored AND NOT same) AS changed_rows,
       (SELECT count(*) FROM (SELECT 1 FROM customer_feed WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY customer_id, updated_at HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (late) AS late_rows, count(*) FILTER (outdated) AS outdated_rows FROM c
UNION ALL
SELECT 'product_feed', count(*), count(*) FILTER (stored AND same), count(*) FILTER (stored AND NOT same),
       (SELECT count(*) FROM (SELECT 1 FROM product_feed WHERE product_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY product_id, updated_at HAVING count(*) > 1)),
       count(*) FILTER (late), count(*) FILTER (outdated) FROM p
UNION ALL
SELECT 'order_feed', count(*), count(*) FILTER (stored AND same), count(*) FILTER (stored AND NOT same),
       (SELECT count(*) FROM (SELECT 1 FROM order_feed WHERE order_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY order_id, updated_at HAVING count(*) > 1)),
       count(*) FILTER (late), count(*) FILTER (outdated) FROM o
UNION ALL
SELECT 'event_feed', count(*), count(*) FILTER (stored AND same), count(*) FILTER (stored AND NOT same),
       (SELECT count(*) FROM (SELECT 1 FROM event_feed WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)),
       NULL, NULL FROM e
