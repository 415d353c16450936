-- Customer ids linked by a shared normalised email, transitively.
WITH RECURSIVE ids AS (SELECT DISTINCT customer_id FROM raw_customers),
em AS (SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS e FROM raw_customers WHERE lower(trim(email, ' ')) <> ''),
link AS (SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM em a JOIN em b ON a.e = b.e),
reach(x, y) AS (SELECT customer_id, customer_id FROM ids UNION SELECT reach.x, link.y FROM reach JOIN link ON reach.y = link.x),
lab AS (SELECT x AS customer_id, min(y) AS cluster_id FROM reach GROUP BY 1)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_size FROM lab
