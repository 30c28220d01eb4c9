WITH figures AS (
    SELECT max(batch_id) AS batch_id,
        CASE WHEN count(DISTINCT batch_id) > 1
            THEN (SELECT coalesce(max(mean_shift), 0) FROM {{listing_mean_shift}})
        END AS max_mean_shift,
        CASE WHEN count(DISTINCT batch_id) > 1
            THEN (SELECT max(category_shift) FROM {{listing_category_shift}})
        END AS max_category_shift
    FROM listing_raw
)
SELECT *, NOT coalesce(max_mean_shift < 0.2 AND max_category_shift < 0.3, false) AS retrain,
    CASE WHEN max_mean_shift IS NULL THEN 'first_batch' WHEN retrain THEN 'drift' ELSE 'no_drift' END
        AS reason
FROM figures
