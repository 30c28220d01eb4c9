SELECT run_id, model_name,
    (SELECT coalesce(max(model_version), 0) FROM model_versions AS v WHERE v.model_name = r.model_name)
        + row_number() OVER (PARTITION BY model_name ORDER BY created_at NULLS LAST, run_id)
        AS model_version,
    'None' AS stage, model_path,
    to_json(map_from_entries(list_sort(map_entries(params))))::VARCHAR AS params_json
FROM model_runs AS r
WHERE status = 'FINISHED' AND model_name IS NOT NULL AND model_path IS NOT NULL
    AND run_id NOT IN (SELECT run_id FROM model_versions)
