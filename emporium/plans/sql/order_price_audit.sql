-- Completed orders against the catalogue price valid when they were placed, per product.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM raw_orders)
           WHERE rn = 1 AND status = 'completed'),
priced AS (SELECT o.*, (SELECT arg_max(p.unit_price, p.updated_at) FROM raw_products p
                        WHERE p.product_id = o.product_id AND p.updated_at <= o.ordered_at) AS price FROM o)
SELECT product_id, count(*) AS completed_orders, count(*) FILTER (price IS NULL) AS unpriced_orders,
       count(*) FILTER (unit_price > price) AS overcharged_orders, count(*) FILTER (unit_price < price) AS undercharged_orders,
       coalesce(sum(quantity * (unit_price - price)), 0)::DECIMAL(22,2) AS charge_difference
FROM priced GROUP BY product_id
