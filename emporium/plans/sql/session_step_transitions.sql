-- Directly consecutive event pairs within sessions.
WITH e AS (SELECT session_id, lower(event_name) AS from_event,
                  lead(lower(event_name)) OVER (PARTITION BY session_id ORDER BY occurred_at, event_id) AS to_event
           FROM raw_events)
SELECT from_event, to_event, count(*)::BIGINT AS transitions, count(DISTINCT session_id)::BIGINT AS sessions
FROM e WHERE to_event IS NOT NULL GROUP BY 1, 2
