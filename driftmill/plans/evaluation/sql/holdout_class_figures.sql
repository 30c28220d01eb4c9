-- The margins of each run's confusion matrix, and the figures that follow from them.
SELECT run_id, actual_class AS class, row_count AS hits,
    (sum(row_count) OVER (PARTITION BY run_id, actual_class))::BIGINT AS support,
    sum(row_count) OVER (PARTITION BY run_id, predicted_class) AS guesses,
    hits / greatest(guesses, 1) AS class_precision, hits / greatest(support, 1) AS class_recall,
    CASE WHEN hits = 0 THEN 0 ELSE 2 / (1 / class_precision + 1 / class_recall) END AS f1
FROM {{holdout_confusion_matrix}}
QUALIFY actual_class = predicted_class
