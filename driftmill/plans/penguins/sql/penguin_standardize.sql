WITH cells AS (
    SELECT penguin_id, species IS NOT NULL AS is_training, feature,
        (x - avg(x) FILTER (species IS NOT NULL) OVER same)
            / coalesce(nullif(stddev_pop(x) FILTER (species IS NOT NULL) OVER same, 0), 1) AS z
    FROM (
        UNPIVOT {{measured_birds}}
        ON bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g INTO NAME feature VALUE x
    )
    WINDOW same AS (PARTITION BY feature)
)
SELECT penguin_id, is_training,
    max(z) FILTER (feature = 'bill_length_mm') AS bill_length_z,
    max(z) FILTER (feature = 'bill_depth_mm') AS bill_depth_z,
    max(z) FILTER (feature = 'flipper_length_mm') AS flipper_length_z,
    max(z) FILTER (feature = 'body_mass_g') AS body_mass_z
FROM cells
GROUP BY penguin_id, is_training
