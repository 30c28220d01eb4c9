SELECT row_number() OVER (ORDER BY poll_id, array_no) AS raw_id, poll_id, batch_id, data_hash,
    fields[1] AS elevation, fields[2] AS aspect, fields[3] AS slope,
    fields[4] AS horizontal_distance_to_hydrology, fields[5] AS vertical_distance_to_hydrology,
    fields[6] AS horizontal_distance_to_roadways, fields[7] AS hillshade_9am,
    fields[8] AS hillshade_noon, fields[9] AS hillshade_3pm,
    fields[10] AS horizontal_distance_to_fire_points, fields[11] AS wilderness_area,
    fields[12] AS soil_type, fields[13] AS cover_type
FROM {{cover_feed_arrays}}
WHERE is_inserted
