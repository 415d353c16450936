-- Load latency of events per event day.
SELECT CAST(occurred_at AS DATE) AS event_date, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(occurred_at) > 3600000000)::BIGINT AS late_events,
       count(*) FILTER (WHERE loaded_at < occurred_at)::BIGINT AS negative_lag,
       max(floor((epoch_us(loaded_at) - epoch_us(occurred_at)) / 1000000))::BIGINT AS max_lag_seconds
FROM raw_events GROUP BY 1
