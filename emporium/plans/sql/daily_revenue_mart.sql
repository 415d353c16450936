-- Daily revenue, 2026-04-01 to 2026-05-20, with a trailing seven-day mean.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
                 FROM raw_orders) WHERE rn = 1),
f AS (SELECT CAST(ordered_at AS DATE) AS d, status,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS rev FROM o),
daily AS (SELECT d, count(*) FILTER (WHERE status = 'completed') AS c, count(*) FILTER (WHERE status = 'refunded') AS r,
                 sum(rev) FILTER (WHERE status = 'completed') AS g FROM f GROUP BY d),
cal AS (SELECT x::DATE AS date_day FROM generate_series(DATE '2026-04-01', DATE '2026-05-20', INTERVAL 1 DAY) t(x)),
filled AS (SELECT cal.date_day, coalesce(c, 0) AS c, coalesce(r, 0) AS r, coalesce(g, 0)::DECIMAL(12,2) AS g
           FROM cal LEFT JOIN daily ON cal.date_day = daily.d),
win AS (SELECT *, sum(g * 100) OVER w AS cents, count(*) OVER w AS k FROM filled
        WINDOW w AS (ORDER BY date_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT date_day, c::BIGINT AS completed_orders, r::BIGINT AS refunded_orders, g AS gross_revenue,
       ((2 * cents::HUGEINT + k) // (2 * k) / 100)::DECIMAL(12,2) AS revenue_7d_avg
FROM win
