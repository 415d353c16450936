-- Order versions per load day, late ones and the worst delay.
SELECT CAST(ingested_at AS DATE) AS load_date, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(updated_at) > 86400000000)::BIGINT AS late_rows,
       max(floor((epoch_us(ingested_at) - epoch_us(updated_at)) / 1000000))::BIGINT AS max_lag_seconds
FROM raw_orders GROUP BY 1
