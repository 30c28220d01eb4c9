WITH RECURSIVE totals AS MATERIALIZED (
    SELECT poll_id, batch_id, (sum(inserted) OVER (ORDER BY poll_id))::BIGINT AS total_rows
    FROM {{cover_load_audit}}
    WHERE inserted > 0
), trainings(training_no, total_rows, last_size) AS (
    SELECT 0::BIGINT, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT training_no + 1,
        (SELECT min(t.total_rows) FROM totals AS t WHERE t.total_rows >= trainings.total_rows + 100),
        total_rows
    FROM trainings
    WHERE total_rows IS NOT NULL
)
SELECT poll_id, batch_id, training_no, total_rows, total_rows - last_size AS new_rows
FROM trainings JOIN totals USING (total_rows)
