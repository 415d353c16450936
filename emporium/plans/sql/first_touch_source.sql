-- First event of each customer seen on the site.
SELECT customer_id, arg_min(lower(utm_source), (occurred_at, event_id)) AS first_source, min(occurred_at) AS first_seen_at,
       count(*)::BIGINT AS events
FROM raw_events GROUP BY 1
