SELECT run_id, sum(support)::BIGINT AS row_count, sum(hits) / sum(support) AS accuracy,
    avg(f1) AS f1_macro, coalesce(max(f1) FILTER (class = 1), 0) AS f1_class_1
FROM {{holdout_class_figures}}
GROUP BY run_id
