WITH RECURSIVE history AS MATERIALIZED (
    SELECT version_id, v.model_name, model_version, metrics['rmse'] AS rmse,
        row_number() OVER (PARTITION BY v.model_name ORDER BY model_version, version_id) AS turn
    FROM model_versions AS v JOIN model_runs USING (run_id)
    WHERE isfinite(metrics['rmse'])
), replay AS (
    SELECT *, 'promoted_first_model' AS decision, model_version AS champion_version,
        rmse AS champion_rmse
    FROM history
    WHERE turn = 1
    UNION ALL
    SELECT h.*, if(h.rmse < r.champion_rmse * 0.95::DOUBLE, 'promoted', 'not_promoted'),
        if(h.rmse < r.champion_rmse * 0.95::DOUBLE, h.model_version, r.champion_version),
        if(h.rmse < r.champion_rmse * 0.95::DOUBLE, h.rmse, r.champion_rmse)
    FROM replay AS r JOIN history AS h ON h.model_name = r.model_name AND h.turn = r.turn + 1
)
SELECT * EXCLUDE (turn) FROM replay
