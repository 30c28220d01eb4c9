SELECT model_name, model_version, upper_bound,
    count(*) FILTER (duration_s <= upper_bound::DOUBLE) AS bucket_count,
    count(*) AS duration_count, sum(duration_s) AS duration_sum
FROM (
    SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0',
        '2.5', '5.0', '7.5', '10.0', '+Inf']) AS upper_bound
    FROM serving_log
    WHERE error_type IS NULL AND isfinite(duration_s) AND duration_s >= 0
)
GROUP BY model_name, model_version, upper_bound
