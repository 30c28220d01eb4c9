SELECT *, abs(current_mean - history_mean) / (abs(history_mean) + 0.000001) AS mean_shift
FROM (
    SELECT column_name, avg(x) FILTER (is_current) AS current_mean,
        avg(x) FILTER (NOT is_current) AS history_mean
    FROM (
        UNPIVOT (SELECT batch_id = max(batch_id) OVER () AS is_current, * FROM listing_raw)
        ON bed, bath, acre_lot, house_size INTO NAME column_name VALUE x
    )
    WHERE isfinite(x)
    GROUP BY column_name
)
WHERE current_mean IS NOT NULL AND history_mean IS NOT NULL
