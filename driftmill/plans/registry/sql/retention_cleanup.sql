SELECT 'serving_log' AS table_name, log_id::VARCHAR AS row_key, logged_at AS row_time
FROM serving_log
WHERE (logged_at < TIMESTAMP '2025-07-01' - INTERVAL 30 DAY) IS NOT TRUE
UNION ALL
SELECT 'model_runs', run_id, created_at
FROM model_runs
WHERE (created_at < TIMESTAMP '2025-07-01' - INTERVAL 60 DAY) IS NOT TRUE
