-- Funnel per session source.
WITH s AS (
  SELECT session_id, min(lower(utm_source)) AS utm_source,
         count(*) FILTER (WHERE lower(event_name) = 'page_view') AS pv,
         count(*) FILTER (WHERE lower(event_name) = 'product_view') AS prv,
         count(*) FILTER (WHERE lower(event_name) = 'add_to_cart') AS atc,
         count(*) FILTER (WHERE lower(event_name) = 'checkout_started') AS co,
         count(*) FILTER (WHERE lower(event_name) = 'purchase') AS pu
  FROM raw_events GROUP BY session_id),
t AS (SELECT utm_source, count(*) AS sessions, sum(pv) AS pv, sum(prv) AS prv, sum(atc) AS atc, sum(co) AS co, sum(pu) AS pu
      FROM s GROUP BY utm_source)
SELECT utm_source, sessions::BIGINT AS sessions, pv::BIGINT AS page_views, prv::BIGINT AS product_views,
       atc::BIGINT AS add_to_carts, co::BIGINT AS checkouts, pu::BIGINT AS purchases,
       CASE WHEN prv = 0 THEN NULL ELSE ((20000 * atc::HUGEINT + prv) // (2 * prv) / 10000)::DECIMAL(12,4) END AS cart_rate,
       CASE WHEN co = 0 THEN NULL ELSE ((20000 * pu::HUGEINT + co) // (2 * co) / 10000)::DECIMAL(12,4) END AS checkout_conversion_rate
FROM t
