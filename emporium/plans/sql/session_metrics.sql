-- One row per session.
SELECT session_id, min(customer_id) AS customer_id, min(lower(utm_source)) AS utm_source,
       min(occurred_at) AS session_started_at,
       count(*) FILTER (WHERE lower(event_name) = 'page_view')::BIGINT AS page_views,
       count(*) FILTER (WHERE lower(event_name) = 'product_view')::BIGINT AS product_views,
       count(*) FILTER (WHERE lower(event_name) = 'add_to_cart')::BIGINT AS add_to_carts,
       count(*) FILTER (WHERE lower(event_name) = 'checkout_started')::BIGINT AS checkouts,
       count(*) FILTER (WHERE lower(event_name) = 'purchase')::BIGINT AS purchases
FROM raw_events GROUP BY session_id
