WITH cells AS (
    SELECT penguin_id, name, CASE WHEN isfinite(x) THEN x END AS x
    FROM (
        SELECT * REPLACE (study_year::DOUBLE AS study_year) FROM penguin_raw
        -- A row of nulls keeps all pairs in the result when the table is empty.
        UNION ALL BY NAME SELECT NULL AS penguin_id
    ) UNPIVOT INCLUDE NULLS (
        x FOR name IN (bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g, study_year))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_rows,
    nullif(corr(a.x, b.x), 'nan') AS correlation
FROM cells AS a JOIN cells AS b ON a.penguin_id IS NOT DISTINCT FROM b.penguin_id
GROUP BY a.name, b.name
