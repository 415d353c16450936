-- Sessions per source reaching each funnel step in order.
WITH e AS (SELECT session_id, lower(event_name) AS n,
                  row_number() OVER (PARTITION BY session_id ORDER BY occurred_at, event_id) AS pos FROM raw_events),
src AS (SELECT session_id, min(lower(utm_source)) AS utm_source FROM raw_events GROUP BY 1),
p1 AS (SELECT session_id, min(pos) AS p FROM e WHERE n = 'page_view' GROUP BY 1),
p2 AS (SELECT e.session_id, min(pos) AS p FROM e JOIN p1 USING (session_id) WHERE n = 'product_view' AND pos > p1.p GROUP BY 1),
p3 AS (SELECT e.session_id, min(pos) AS p FROM e JOIN p2 USING (session_id) WHERE n = 'add_to_cart' AND pos > p2.p GROUP BY 1),
p4 AS (SELECT e.session_id, min(pos) AS p FROM e JOIN p3 USING (session_id) WHERE n = 'checkout_started' AND pos > p3.p GROUP BY 1),
p5 AS (SELECT e.session_id, min(pos) AS p FROM e JOIN p4 USING (session_id) WHERE n = 'purchase' AND pos > p4.p GROUP BY 1)
SELECT utm_source, count(*)::BIGINT AS sessions, count(p1.p)::BIGINT AS reached_page_view,
       count(p2.p)::BIGINT AS reached_product_view, count(p3.p)::BIGINT AS reached_add_to_cart,
       count(p4.p)::BIGINT AS reached_checkout, count(p5.p)::BIGINT AS reached_purchase
FROM src LEFT JOIN p1 USING (session_id) LEFT JOIN p2 USING (session_id) LEFT JOIN p3 USING (session_id)
         LEFT JOIN p4 USING (session_id) LEFT JOIN p5 USING (session_id)
GROUP BY 1
