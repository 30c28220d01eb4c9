SELECT 'version_run' AS relation, version_id::VARCHAR AS child_key, run_id AS missing_key
FROM model_versions ANTI JOIN model_runs USING (run_id)
UNION ALL
SELECT 'score_run', score_id::VARCHAR, run_id
FROM holdout_scores ANTI JOIN model_runs USING (run_id)
WHERE run_id IS NOT NULL
UNION ALL
SELECT 'run_batch', run_id, batch_id
FROM model_runs ANTI JOIN cover_raw USING (batch_id)
WHERE tags['dataset'] = 'cover' AND batch_id IS NOT NULL
