-- Cohort revenue by months since first completed order, with running totals per cohort and per member.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
f AS (SELECT customer_id, date_trunc('month', CAST(ordered_at AS DATE))::DATE AS m,
             greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS rev FROM o WHERE status = 'completed'),
cm AS (SELECT customer_id, m, sum(rev) AS rev FROM f GROUP BY 1, 2),
coh AS (SELECT customer_id, min(m) AS c FROM cm GROUP BY 1),
curve AS (SELECT coh.c AS cohort_month, datediff('month', coh.c, cm.m)::INT AS months_since, sum(cm.rev) AS revenue
          FROM cm JOIN coh USING (customer_id) GROUP BY 1, 2),
sz AS (SELECT c AS cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
cum AS (SELECT curve.*, sz.cohort_size,
               sum(revenue) OVER (PARTITION BY curve.cohort_month ORDER BY months_since ROWS UNBOUNDED PRECEDING) AS cumulative
        FROM curve JOIN sz USING (cohort_month))
SELECT cohort_month, months_since, cohort_size::BIGINT AS cohort_size, revenue::DECIMAL(22,2) AS revenue,
       cumulative::DECIMAL(22,2) AS cumulative_revenue,
       ((2 * (cumulative * 100)::HUGEINT + cohort_size) // (2 * cohort_size) / 100)::DECIMAL(12,2) AS cumulative_revenue_per_customer
FROM cum
