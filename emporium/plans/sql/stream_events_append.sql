-- Feed events appended: complete rows, least row per new event id.
WITH f AS (SELECT * FROM event_feed WHERE COLUMNS(*) IS NOT NULL),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                       ORDER BY customer_id, session_id, event_name, occurred_at, utm_source, loaded_at) AS rn FROM f) WHERE rn = 1)
SELECT event_id, customer_id, session_id, event_name, occurred_at, utm_source, loaded_at
FROM one WHERE event_id NOT IN (SELECT event_id FROM raw_events)
