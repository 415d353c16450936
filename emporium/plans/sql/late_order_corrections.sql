-- Per load day, versions below the newest updated_at loaded on earlier days.
WITH l AS (SELECT order_id, updated_at, CAST(ingested_at AS DATE) AS load_date FROM raw_orders),
d AS (SELECT load_date, max(updated_at) AS newest FROM l GROUP BY 1),
m AS (SELECT load_date, max(newest) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM d)
SELECT l.load_date, m.mark, count(*)::BIGINT AS versions,
       count(*) FILTER (WHERE m.mark IS NOT NULL AND l.updated_at < m.mark)::BIGINT AS missed_versions,
       count(DISTINCT CASE WHEN m.mark IS NOT NULL AND l.updated_at < m.mark THEN l.order_id END)::BIGINT AS missed_orders
FROM l JOIN m USING (load_date) GROUP BY 1, 2
