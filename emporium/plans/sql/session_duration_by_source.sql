-- Session count, mean and longest duration per session source.
WITH s AS (SELECT session_id, min(lower(utm_source)) AS src, epoch_us(max(occurred_at)) - epoch_us(min(occurred_at)) AS us
           FROM raw_events GROUP BY 1)
SELECT src AS utm_source, count(*)::BIGINT AS sessions, avg(us) / 1000000.0 AS avg_duration_seconds,
       floor(max(us) / 1000000)::BIGINT AS max_duration_seconds
FROM s GROUP BY 1
