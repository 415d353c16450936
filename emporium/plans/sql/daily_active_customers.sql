-- Distinct customers and sessions, and events, per UTC day.
SELECT CAST(occurred_at AS DATE) AS event_date, count(DISTINCT customer_id)::BIGINT AS active_customers,
       count(DISTINCT session_id)::BIGINT AS sessions, count(*)::BIGINT AS events
FROM raw_events GROUP BY 1
