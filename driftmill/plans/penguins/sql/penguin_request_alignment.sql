WITH birds AS (
    SELECT request_id,
        [numbers['bill_length_mm'], numbers['bill_depth_mm'], numbers['flipper_length_mm'],
            numbers['body_mass_g'],
            CASE WHEN (content ->> 'year') IS NULL THEN 2008
                WHEN numbers['year'] = floor(numbers['year']) THEN numbers['year'] END] AS base,
        coalesce(content ->> 'island', 'Brevoke') AS island,
        lower(coalesce(content ->> 'sex', 'male')) AS sex
    FROM {{request_objects}}
    JOIN (
        SELECT request_id, map(list(field), list(number)) AS numbers
        FROM {{request_numbers}}
        GROUP BY request_id
    ) USING (request_id)
    WHERE service = 'penguin'
)
SELECT request_id,
    base || [island = 'Kelmarsk', island = 'Tolvane', sex = 'male', false]::DOUBLE[] AS features,
    base || [coalesce(list_position(['Kelmarsk', 'Tolvane'], island), 0), (sex = 'female')::INT]
        ::DOUBLE[] AS ordinal_features
FROM birds
WHERE list_count(base) = 5
