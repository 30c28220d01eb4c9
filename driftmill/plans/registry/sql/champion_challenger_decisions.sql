WITH errors AS (
    SELECT run_id, metrics['rmse'] AS rmse FROM model_runs WHERE isfinite(metrics['rmse'])
), candidates AS (
    SELECT model_name, first(run_id ORDER BY created_at DESC NULLS LAST, run_id DESC) AS run_id
    FROM model_runs
    WHERE status = 'FINISHED' AND tags['dataset'] = 'listing' AND model_name IS NOT NULL
    GROUP BY model_name
), champions AS (
    SELECT model_name, run_id, model_version, rmse
    FROM model_versions LEFT JOIN errors USING (run_id)
    WHERE stage = 'Production'
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY model_version DESC, version_id DESC) = 1
), duels AS (
    SELECT c.model_name, c.run_id AS candidate_run_id,
        (SELECT max(v.model_version) FROM model_versions AS v
            WHERE v.model_name = c.model_name AND v.run_id = c.run_id) AS candidate_version,
        e.rmse AS candidate_rmse, p.model_version AS champion_version, p.rmse AS champion_rmse,
        p.run_id AS champion_run_id
    FROM candidates AS c
    LEFT JOIN errors AS e ON e.run_id = c.run_id
    LEFT JOIN champions AS p ON p.model_name = c.model_name
)
SELECT * EXCLUDE (champion_run_id),
    CASE WHEN candidate_rmse IS NULL THEN 'skipped_no_metric'
        WHEN candidate_version IS NULL THEN 'skipped_no_version'
        WHEN champion_version IS NULL THEN 'promoted_first_model'
        WHEN champion_run_id = candidate_run_id THEN 'already_production'
        WHEN champion_rmse IS NULL THEN 'promoted_no_metric_in_prod'
        WHEN candidate_rmse < champion_rmse * 0.95::DOUBLE THEN 'promoted'
        ELSE 'not_promoted' END AS decision,
    CASE WHEN decision LIKE 'promoted%' THEN candidate_version ELSE champion_version END
        AS production_version
FROM duels
