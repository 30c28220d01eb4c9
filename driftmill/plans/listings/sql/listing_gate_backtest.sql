WITH clean AS MATERIALIZED {{listing_clean_increment}},
paired AS (
    SELECT judged, batch_id = judged AS is_current, bed::DOUBLE AS bed, bath::DOUBLE AS bath,
        acre_lot::DOUBLE AS acre_lot, house_size::DOUBLE AS house_size, status, city, state, zip_code
    FROM clean JOIN (SELECT DISTINCT batch_id AS judged FROM clean) ON batch_id <= judged
), means AS (
    SELECT judged, avg(x) FILTER (is_current) AS now, avg(x) FILTER (NOT is_current) AS past
    FROM (UNPIVOT paired ON bed, bath, acre_lot, house_size INTO NAME column_name VALUE x)
    GROUP BY judged, column_name
), counts AS (
    SELECT judged, column_name,
        count(*) FILTER (is_current) AS now, count(*) FILTER (NOT is_current) AS past
    FROM (UNPIVOT paired ON status, city, state, zip_code INTO NAME column_name VALUE category)
    GROUP BY judged, column_name, category
), distances AS (
    SELECT judged, sum(gap) / 2 AS distance
    FROM (
        SELECT judged, column_name,
            abs(now / greatest(sum(now) OVER col, 1) - past / greatest(sum(past) OVER col, 1)) AS gap
        FROM counts
        WINDOW col AS (PARTITION BY judged, column_name)
    )
    GROUP BY judged, column_name
), figures AS (
    SELECT judged AS batch_id, count(*) FILTER (is_current) AS batch_rows,
        count(acre_lot) AS usable_rows,
        CASE WHEN NOT bool_and(is_current) THEN (
            SELECT max(abs(now - past) / (abs(past) + 0.000001))
            FROM means WHERE means.judged = paired.judged) END AS max_mean_shift,
        CASE WHEN NOT bool_and(is_current) THEN (
            SELECT max(distance) FROM distances WHERE distances.judged = paired.judged)
        END AS max_category_shift
    FROM paired
    GROUP BY judged
)
SELECT *,
    CASE WHEN batch_rows < 5000 THEN 'skip_small_batch'
        WHEN max_mean_shift < 0.2 AND max_category_shift < 0.3 THEN 'skip_no_drift'
        WHEN usable_rows < 100 THEN 'skip_few_usable'
        WHEN max_mean_shift IS NULL THEN 'first_batch'
        ELSE 'drift' END AS decision
FROM figures
