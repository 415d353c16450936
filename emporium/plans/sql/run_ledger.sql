-- Ledger after recording run manual__2026-06-01T02:00:00+00:00 as raw_loaded with 0 rows.
SELECT run_id, dag_id, data_interval_start, data_interval_end,
       CASE WHEN run_id = 'manual__2026-06-01T02:00:00+00:00' THEN 'raw_loaded' ELSE status END AS status,
       CASE WHEN run_id = 'manual__2026-06-01T02:00:00+00:00' THEN 0 ELSE rows_loaded END AS rows_loaded,
       CASE WHEN run_id = 'manual__2026-06-01T02:00:00+00:00' THEN TIMESTAMPTZ '2026-06-01 02:00:00+00' ELSE created_at END AS created_at
FROM pipeline_runs
UNION ALL
SELECT 'manual__2026-06-01T02:00:00+00:00', 'shop_daily_elt', TIMESTAMPTZ '2026-05-31 00:00:00+00', TIMESTAMPTZ '2026-06-01 00:00:00+00',
       'raw_loaded', 0, TIMESTAMPTZ '2026-06-01 02:00:00+00'
WHERE NOT EXISTS (SELECT 1 FROM pipeline_runs WHERE run_id = 'manual__2026-06-01T02:00:00+00:00')
