-- Events and sessions per UTC hour and event name.
SELECT date_trunc('hour', occurred_at) AS event_hour, lower(event_name) AS event_name, count(*)::BIGINT AS events,
       count(DISTINCT session_id)::BIGINT AS sessions
FROM raw_events GROUP BY 1, 2
