-- Every inner array of the usable polls, with its fingerprint and what becomes of it.
WITH polls AS (
    SELECT DISTINCT poll_id, batch_id, CASE WHEN json_valid(body) THEN body::JSON END AS content
    FROM cover_feed
), arrays AS (
    SELECT poll_id, batch_id, unnest(content -> '$.data[*]') AS sent,
        generate_subscripts(content -> '$.data[*]', 1)::INT AS array_no
    FROM polls
    WHERE json_type(content, 'data') = 'ARRAY'
        AND list_has_all(['ARRAY', 'NULL'], json_type(content, '$.data[*]'))
), hashed AS (
    SELECT poll_id, batch_id, array_no, fields,
        json_type(sent) = 'NULL' OR len(fields) > 13
            OR len(list_filter(fields, lambda x: length(x) > 90)) > 0 AS has_failed,
        sha256(array_to_string(
            list_transform(range(1, 14), lambda i: coalesce(fields[i], 'None')), '|')) AS data_hash
    FROM (SELECT *, sent ->> '$[*]' AS fields FROM arrays)
)
SELECT *, NOT has_failed AND row_number() OVER (
    PARTITION BY has_failed, data_hash ORDER BY poll_id, array_no) = 1 AS is_inserted
FROM hashed
