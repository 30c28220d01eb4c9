WITH codes AS (
    SELECT lower(area_text) AS folded, min(area_code) AS code
    FROM {{area_dictionary_growth}}
    GROUP BY folded
), cells AS (
    SELECT raw_id, map(list(field_name), list(number)) AS numbers, max(code) AS area,
        bool_or(number NOT BETWEEN -2147483648 AND 2147483647) AS overflows
    FROM {{cover_field_values}}
    LEFT JOIN codes ON folded = CASE WHEN field_name = 'wilderness_area' THEN lower(trimmed) END
    GROUP BY raw_id
)
SELECT raw_id, batch_id,
    coalesce(numbers['elevation'], 0)::INT AS elevation,
    coalesce(numbers['aspect'], 0)::INT AS aspect,
    coalesce(numbers['slope'], 0)::INT AS slope,
    coalesce(numbers['horizontal_distance_to_hydrology'], 0)::INT AS horizontal_distance_to_hydrology,
    coalesce(numbers['vertical_distance_to_hydrology'], 0)::INT AS vertical_distance_to_hydrology,
    coalesce(numbers['horizontal_distance_to_roadways'], 0)::INT AS horizontal_distance_to_roadways,
    coalesce(numbers['hillshade_9am'], 0)::INT AS hillshade_9am,
    coalesce(numbers['hillshade_noon'], 0)::INT AS hillshade_noon,
    coalesce(numbers['hillshade_3pm'], 0)::INT AS hillshade_3pm,
    coalesce(numbers['horizontal_distance_to_fire_points'], 0)::INT
        AS horizontal_distance_to_fire_points,
    coalesce(area, 0) AS wilderness_area,
    coalesce(numbers['soil_type'], 0)::INT AS soil_type,
    coalesce(numbers['cover_type'], 0)::INT AS cover_type,
    coalesce(numbers['cover_type'], 0) NOT BETWEEN 0 AND 6 AS label_warning
FROM cover_raw LEFT JOIN cells USING (raw_id)
WHERE overflows IS NOT TRUE
