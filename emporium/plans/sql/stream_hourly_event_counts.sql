-- Events per UTC hour and lower-cased event name.
SELECT date_trunc('hour', occurred_at) AS event_hour, lower(event_name) AS event_name, count(*)::BIGINT AS events
FROM raw_events GROUP BY 1, 2
