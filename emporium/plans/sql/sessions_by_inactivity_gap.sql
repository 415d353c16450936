-- Sessions re-derived per customer with a 30-minute inactivity gap.
WITH e AS (SELECT customer_id, occurred_at, event_id,
                  lag(occurred_at) OVER (PARTITION BY customer_id ORDER BY occurred_at, event_id) AS prev FROM raw_events),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(occurred_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY customer_id ORDER BY occurred_at, event_id ROWS UNBOUNDED PRECEDING) AS idx FROM e)
SELECT customer_id, idx::BIGINT AS session_index, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
       count(*)::BIGINT AS events
FROM s GROUP BY 1, 2
