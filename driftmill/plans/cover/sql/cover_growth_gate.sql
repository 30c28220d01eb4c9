WITH runs AS (
    SELECT * FROM model_runs WHERE tags['dataset'] = 'cover'
), last_trainings AS (
    SELECT experiment, run_id,
        trunc(metrics['n_samples_train'] + metrics['n_samples_test'])::BIGINT AS size
    FROM runs
    WHERE status = 'FINISHED'
        AND isfinite(metrics['n_samples_train']) AND isfinite(metrics['n_samples_test'])
    QUALIFY row_number() OVER (
        PARTITION BY experiment ORDER BY created_at DESC NULLS LAST, run_id DESC) = 1
)
SELECT *, eligible_rows - last_size AS new_rows, new_rows >= 100 AS retrain
FROM (
    SELECT experiment,
        (SELECT count(*) FROM cover_raw WHERE processing_status = 'processed') AS eligible_rows,
        run_id AS last_run_id, coalesce(size, 0) AS last_size
    FROM (SELECT DISTINCT experiment FROM runs) LEFT JOIN last_trainings USING (experiment)
)
