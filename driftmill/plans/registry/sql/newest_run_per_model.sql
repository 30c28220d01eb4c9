SELECT model_name, run_id, model_path, created_at
FROM model_runs
WHERE status = 'FINISHED' AND model_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY created_at DESC NULLS LAST, run_id DESC) = 1
