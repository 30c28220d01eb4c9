WITH kept AS (
    SELECT run_id FROM model_runs WHERE coalesce(status, '') NOT IN ('FAILED', 'KILLED')
)
SELECT * FROM (
    SELECT 'model_runs' AS table_name, run_id AS row_key, run_id FROM model_runs
    UNION ALL SELECT 'model_versions', version_id::VARCHAR, run_id FROM model_versions
    UNION ALL SELECT 'holdout_scores', score_id::VARCHAR, run_id FROM holdout_scores
)
WHERE run_id IS NULL OR run_id IN (SELECT run_id FROM kept)
