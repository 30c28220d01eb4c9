SELECT experiment, count(*) AS total_runs, min(created_at) AS first_run, max(updated_at) AS last_run,
    rank() OVER (ORDER BY count(*) DESC) AS busy_rank
FROM model_runs
GROUP BY experiment
