-- Cart sessions per session day, those without a purchase, and the rate.
WITH s AS (SELECT session_id, CAST(min(occurred_at) AS DATE) AS d,
                  count(*) FILTER (WHERE lower(event_name) = 'add_to_cart') AS carts,
                  count(*) FILTER (WHERE lower(event_name) = 'purchase') AS buys
           FROM raw_events GROUP BY 1),
p AS (SELECT d, count(*) AS c, count(*) FILTER (WHERE buys = 0) AS a FROM s WHERE carts > 0 GROUP BY 1)
SELECT d AS session_date, c::BIGINT AS cart_sessions, a::BIGINT AS abandoned,
       ((20000 * a::HUGEINT + c) // (2 * c) / 10000)::DECIMAL(12,4) AS abandonment_rate
FROM p
