WITH cells AS (
    UNPIVOT (SELECT * FROM {{measured_birds}} WHERE species IS NOT NULL)
    ON bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g INTO NAME feature VALUE x
), ranges AS (
    SELECT species, feature, unnest(range(20))::INT AS bin_no,
        min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS low,
        max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS high
    FROM cells
    GROUP BY species, feature
)
SELECT species, feature, bin_no, low + bin_no * (high - low) / 20 AS bin_start,
    low + (bin_no + 1) * (high - low) / 20 AS bin_end,
    count(*) FILTER (least(floor((20 * (x - low)) / (high - low)), 19) = bin_no) AS row_count
FROM ranges JOIN cells USING (species, feature)
GROUP BY species, feature, bin_no, low, high
