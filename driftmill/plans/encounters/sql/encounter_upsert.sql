SELECT * FROM (
    SELECT * FROM {{encounter_clean_rows}}
    WHERE batch_id IS NOT NULL
    QUALIFY count(DISTINCT encounter_id) OVER (PARTITION BY batch_id)
        = count(*) OVER (PARTITION BY batch_id)
)
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY encounter_id)
