WITH classes AS {{holdout_class_figures}}
SELECT run_id, class::VARCHAR AS label, class_precision, class_recall, f1, support FROM classes
UNION ALL
SELECT run_id, 'macro_avg', avg(class_precision), avg(class_recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted_avg', weighted_avg(class_precision, support),
    weighted_avg(class_recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
