-- Completed orders per source of the customer's latest event at or before the order.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
c AS (SELECT order_id, customer_id, ordered_at, greatest(quantity * unit_price - discount_amount, 0)::DECIMAL(12,2) AS rev
      FROM o WHERE status = 'completed'),
t AS (SELECT c.order_id, any_value(c.rev) AS rev, arg_max(lower(e.utm_source), (e.occurred_at, e.event_id)) AS src
      FROM c LEFT JOIN raw_events e ON e.customer_id = c.customer_id AND e.occurred_at <= c.ordered_at
      GROUP BY c.order_id)
SELECT src AS utm_source, count(*)::BIGINT AS completed_orders, sum(rev)::DECIMAL(22,2) AS gross_revenue
FROM t GROUP BY 1
