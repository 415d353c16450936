-- Row count, newest load and newest change of each raw table.
SELECT 'raw_customers' AS table_name, count(*)::BIGINT AS row_count, max(ingested_at) AS newest_load, max(updated_at) AS newest_change FROM raw_customers
UNION ALL SELECT 'raw_products', count(*), max(ingested_at), max(updated_at) FROM raw_products
UNION ALL SELECT 'raw_orders', count(*), max(ingested_at), max(updated_at) FROM raw_orders
UNION ALL SELECT 'raw_events', count(*), max(loaded_at), max(occurred_at) FROM raw_events
