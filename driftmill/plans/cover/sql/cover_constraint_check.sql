WITH findings AS (
    SELECT raw_id, field_name,
        CASE WHEN field_name = 'processing_status'
                THEN CASE WHEN x NOT IN ('raw', 'processed', 'failed') THEN 'value' END
            WHEN field_name <> 'cover_type'
                THEN CASE WHEN length(x) > if(field_name = 'batch_id', 50, 90) THEN 'length' END
            WHEN x IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN 'type'
            WHEN x::DOUBLE <> floor(x::DOUBLE) THEN 'type'
            WHEN x::DOUBLE NOT BETWEEN 0 AND 6 THEN 'range'
        END AS rule
    FROM (SELECT * EXCLUDE (created_at) FROM cover_raw)
        UNPIVOT INCLUDE NULLS (x FOR field_name IN (COLUMNS(* EXCLUDE raw_id)))
)
SELECT raw_id, batch_id, bool_and(field_name = 'cover_type') AS accepted,
    coalesce(list_sort(list(field_name || ':' || rule) FILTER (field_name <> 'cover_type')), [])
        AS violations,
    coalesce(list(field_name || ':' || rule) FILTER (field_name = 'cover_type'), []) AS warnings
FROM findings JOIN cover_raw USING (raw_id)
WHERE rule IS NOT NULL
GROUP BY raw_id, batch_id
