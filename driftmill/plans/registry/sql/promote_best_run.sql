WITH best AS (
    SELECT model_name, run_id, metrics['accuracy'] AS accuracy
    FROM model_runs
    WHERE status = 'FINISHED' AND isfinite(metrics['accuracy'])
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY accuracy DESC, created_at NULLS LAST, run_id) = 1
), chosen AS (
    SELECT model_name, accuracy, arg_max(version_id, (model_version, version_id)) AS winner
    FROM best JOIN model_versions USING (model_name, run_id)
    GROUP BY model_name, accuracy
)
SELECT version_id, model_name, model_version, stage AS old_stage,
    CASE WHEN version_id = winner THEN 'Production'
        WHEN winner IS NOT NULL AND stage = 'Production' THEN 'Archived' ELSE stage END AS new_stage,
    CASE WHEN version_id = winner THEN accuracy END AS primary_metric_value
FROM model_versions LEFT JOIN chosen USING (model_name)
