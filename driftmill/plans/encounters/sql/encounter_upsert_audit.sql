WITH keys AS (
    SELECT batch_id, encounter_id, count(*) AS copies,
        max(count(*)) OVER (PARTITION BY batch_id) = 1 AS is_applied
    FROM {{encounter_clean_rows}}
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id, encounter_id
), effects AS (
    SELECT *, batch_id = min(batch_id) FILTER (is_applied) OVER (PARTITION BY encounter_id) AS is_new
    FROM keys
), batches AS (
    SELECT batch_id, received, (received - coalesce(sum(copies), 0))::BIGINT AS rejected,
        count(*) FILTER (copies > 1) AS repeated_keys, repeated_keys = 0 AS applied,
        count(*) FILTER (is_applied AND is_new) AS inserted,
        count(*) FILTER (is_applied AND NOT is_new) AS replaced
    FROM (SELECT batch_id, count(*) AS received FROM encounter_raw GROUP BY batch_id)
    LEFT JOIN effects USING (batch_id)
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id, received
)
SELECT *, (sum(inserted) OVER (ORDER BY batch_id))::BIGINT AS table_rows FROM batches
