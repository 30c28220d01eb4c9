SELECT batch_id, split, row_count,
    (round(10000 * row_count / sum(row_count) OVER ()) / 100)::DECIMAL(5, 2) AS pct_of_total,
    (round(10000 * sum(row_count) OVER (PARTITION BY split) / sum(row_count) OVER ()) / 100)
        ::DECIMAL(5, 2) AS split_pct
FROM (
    SELECT batch_id, split, count(*) AS row_count
    FROM encounter_raw LEFT JOIN {{encounter_hash_split}} USING (line_no)
    GROUP BY batch_id, split
)
