SELECT run_id, count(*) AS row_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    CASE WHEN count(*) = 1 THEN NULL
        WHEN count(DISTINCT actual_value) = 1 THEN bool_and(miss = 0)::DOUBLE
        ELSE 1 - sum(miss * miss) / sum(deviation * deviation) END AS r2
FROM (
    SELECT run_id, actual_value, output_value - actual_value AS miss,
        actual_value - avg(actual_value) OVER (PARTITION BY run_id) AS deviation
    FROM holdout_scores
    WHERE run_id IS NOT NULL AND isfinite(actual_value) AND isfinite(output_value)
)
GROUP BY run_id
