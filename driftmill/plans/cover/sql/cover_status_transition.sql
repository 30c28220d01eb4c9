SELECT raw_id, batch_id,
    CASE WHEN changed THEN 'processed' ELSE processing_status END AS processing_status, changed
FROM (
    SELECT *, coalesce(processing_status = 'raw'
        AND batch_id = max(batch_id) FILTER (processing_status = 'raw') OVER (), false) AS changed
    FROM cover_raw
)
