-- Web events with lower-case name and source.
SELECT event_id, customer_id, session_id, lower(event_name) AS event_name, occurred_at,
       CAST(occurred_at AS DATE) AS event_date, lower(utm_source) AS utm_source, loaded_at
FROM raw_events
