SELECT request_id, r.model_name,
    CASE WHEN version_id IS NULL THEN 'not_found' WHEN pinned_version IS NOT NULL THEN 'pinned'
        ELSE lower(stage) END AS route,
    model_version, run_id
FROM score_requests AS r
LEFT JOIN model_versions AS v ON r.model_name = v.model_name
    AND coalesce(model_version = pinned_version, stage IN ('Production', 'Staging'))
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY route, model_version DESC, version_id DESC) = 1
