SELECT version_id, model_name, model_version,
    row_number() OVER (PARTITION BY model_name ORDER BY model_version, version_id) AS history_no,
    stage, run_id, tags['status'] AS review_status, tags['rejection_reason'] AS rejection_reason,
    finite['rmse'] AS rmse, finite['mae'] AS mae, finite['r2'] AS r2,
    finite['accuracy'] AS accuracy, finite['f1'] AS f1, finite['f1_macro'] AS f1_macro,
    strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text, stage = 'Production' AS is_production
FROM model_versions
JOIN (
    SELECT run_id, tags,
        map_from_entries(list_filter(map_entries(metrics), lambda x: isfinite(x.value))) AS finite
    FROM model_runs
) USING (run_id)
