-- Events numbered within their session by time, then event id.
SELECT event_id, customer_id, session_id, lower(event_name) AS event_name, CAST(occurred_at AS DATE) AS event_date,
       occurred_at, lower(utm_source) AS utm_source, loaded_at,
       row_number() OVER (PARTITION BY session_id ORDER BY occurred_at, event_id)::BIGINT AS event_sequence_in_session
FROM raw_events
