SELECT experiment,
    (row_number() OVER (PARTITION BY experiment ORDER BY created_at DESC NULLS LAST, run_id DESC))::INT
        AS recency,
    run_id, batch_id,
    metrics['accuracy']::VARCHAR::DECIMAL(18, 4)::DOUBLE AS accuracy,
    metrics['f1_macro']::VARCHAR::DECIMAL(18, 4)::DOUBLE AS f1_macro,
    try_cast(metrics['training_time_seconds']::VARCHAR AS DECIMAL(18, 4))::DOUBLE
        AS training_time_seconds,
    strftime(created_at, '%Y-%m-%d %H:%M') AS created_text
FROM model_runs
WHERE status = 'FINISHED' AND isfinite(metrics['accuracy']) AND isfinite(metrics['f1_macro'])
QUALIFY recency <= 20
