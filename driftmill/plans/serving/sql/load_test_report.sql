WITH scenarios AS (
    SELECT load_test_id, scenario, count(*) AS requests, count(error_type) AS errors,
        (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS seconds,
        list(duration_s ORDER BY duration_s) FILTER (isfinite(duration_s) AND duration_s >= 0)
            AS durations,
        (round(10000 * errors / requests) / 100)::DECIMAL(5, 2) AS error_pct
    FROM serving_log
    WHERE load_test_id IS NOT NULL AND scenario IS NOT NULL
    GROUP BY load_test_id, scenario
)
SELECT load_test_id, scenario, requests, errors, requests / nullif(seconds, 0) AS requests_per_s,
    list_avg(durations) * 1000 AS mean_ms,
    durations[ceil(95 * len(durations) / 100)::BIGINT] * 1000 AS p95_ms, error_pct,
    CASE WHEN error_pct < 1 THEN 'ok' WHEN error_pct < 5 THEN 'warn' ELSE 'fail' END AS verdict,
    max(error_pct) FILTER (scenario = 'high') OVER (PARTITION BY load_test_id) - error_pct
        AS error_pct_gain
FROM scenarios
