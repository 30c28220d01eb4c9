SELECT count(*) AS total_rows, count(DISTINCT batch_id) AS batches, max(created_at) AS last_update
FROM cover_raw
