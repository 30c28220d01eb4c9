SELECT experiment, metric,
    first(run_id ORDER BY metrics[metric] DESC, created_at NULLS LAST, run_id) AS run_id,
    max(metrics[metric]) AS metric_value, count(*) AS candidates
FROM (SELECT *, unnest(['accuracy', 'f1_macro']) AS metric FROM model_runs)
WHERE status = 'FINISHED' AND isfinite(metrics[metric])
GROUP BY experiment, metric
