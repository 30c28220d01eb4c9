WITH findings AS (
    SELECT request_id,
        CASE WHEN content IS NULL THEN 'body:malformed'
            WHEN (content ->> field) IS NULL THEN field || ':missing'
            WHEN number IS NULL OR number <> floor(number) THEN field || ':type'
            WHEN field = 'aspect' AND number NOT BETWEEN 0 AND 360
                OR field = 'slope' AND number NOT BETWEEN 0 AND 90
                OR field LIKE 'hillshade%' AND number NOT BETWEEN 0 AND 255 THEN field || ':range'
        END AS violation
    FROM (
        SELECT *, unnest(['elevation', 'aspect', 'slope', 'horizontal_distance_to_hydrology',
            'vertical_distance_to_hydrology', 'horizontal_distance_to_roadways', 'hillshade_9am',
            'hillshade_noon', 'hillshade_3pm', 'horizontal_distance_to_fire_points',
            'wilderness_area', 'soil_type']) AS field
        FROM {{request_objects}}
        WHERE service = 'cover'
    ) LEFT JOIN {{request_numbers}} USING (request_id, field)
)
SELECT request_id, count(violation) = 0 AS accepted,
    list_sort(list_distinct(list(violation))) AS violations
FROM findings
GROUP BY request_id
