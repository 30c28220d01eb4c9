WITH counts AS (
    SELECT column_name, count(*) FILTER (is_current) AS now, count(*) FILTER (NOT is_current) AS past
    FROM (
        UNPIVOT (
            SELECT batch_id = max(batch_id) OVER () AS is_current, status, city, state,
                (if(isnan(zip_code), NULL, zip_code) + 0)::VARCHAR AS zip_code
            FROM listing_raw
        ) ON status, city, state, zip_code INTO NAME column_name VALUE category
    )
    GROUP BY column_name, category
), gaps AS (
    SELECT column_name,
        abs(now / greatest(sum(now) OVER col, 1) - past / greatest(sum(past) OVER col, 1)) AS gap
    FROM counts
    WINDOW col AS (PARTITION BY column_name)
)
SELECT column_name, count(gap) AS categories, coalesce(sum(gap), 0) / 2 AS category_shift
FROM (VALUES ('status'), ('city'), ('state'), ('zip_code')) AS names(column_name)
LEFT JOIN gaps USING (column_name)
GROUP BY column_name
