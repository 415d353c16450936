-- Each load day's fact is built anew from the rows loaded so far and compared with the day before.
WITH loads AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS load_date FROM raw_orders),
known AS (SELECT l.load_date, CAST(r.ordered_at AS DATE) AS order_date, r.status,
                 greatest(r.quantity * r.unit_price - r.discount_amount, 0)::DECIMAL(12,2) AS revenue,
                 row_number() OVER (PARTITION BY l.load_date, r.order_id ORDER BY r.updated_at DESC, r.ingested_at DESC) AS rn
          FROM loads l JOIN raw_orders r ON CAST(r.ingested_at AS DATE) <= l.load_date),
facts AS (SELECT load_date, order_date, count(*) AS n, sum(revenue) AS revenue FROM known WHERE rn = 1 AND status = 'completed' GROUP BY 1, 2),
grid AS (SELECT l.load_date, d.order_date, coalesce(f.n, 0) AS n, coalesce(f.revenue, 0) AS revenue
         FROM loads l CROSS JOIN (SELECT DISTINCT order_date FROM facts) d LEFT JOIN facts f USING (load_date, order_date)),
steps AS (SELECT *, coalesce(lag(n) OVER w, 0) AS n0, coalesce(lag(revenue) OVER w, 0) AS revenue0 FROM grid
          WINDOW w AS (PARTITION BY order_date ORDER BY load_date))
SELECT order_date, load_date, n0 AS orders_before, n AS orders_after,
       revenue0::DECIMAL(22,2) AS revenue_before, revenue::DECIMAL(22,2) AS revenue_after
FROM steps WHERE n <> n0 OR revenue <> revenue0
