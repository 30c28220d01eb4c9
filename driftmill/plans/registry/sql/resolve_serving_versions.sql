SELECT model_name, model_version, stage, run_id,
    list_sort(list_distinct(list(model_version) OVER (PARTITION BY model_name))) AS servable_versions
FROM model_versions
WHERE stage IN ('Production', 'Staging')
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY stage, model_version DESC, version_id DESC) = 1
