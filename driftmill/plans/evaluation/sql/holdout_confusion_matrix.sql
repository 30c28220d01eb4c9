WITH counts AS (
    SELECT run_id, actual_class, predicted_class, count(*) AS row_count
    FROM holdout_scores JOIN {{holdout_score_decoding}} USING (score_id)
    WHERE run_id IS NOT NULL AND actual_class IS NOT NULL
    GROUP BY run_id, actual_class, predicted_class
), classes AS (
    SELECT run_id, actual_class AS class FROM counts UNION SELECT run_id, predicted_class FROM counts
)
SELECT run_id, actual_class, predicted_class, coalesce(row_count, 0) AS row_count
FROM classes AS actual(run_id, actual_class)
JOIN classes AS predicted(run_id, predicted_class) USING (run_id)
LEFT JOIN counts USING (run_id, actual_class, predicted_class)
