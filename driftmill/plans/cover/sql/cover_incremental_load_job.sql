WITH history AS (
    SELECT sha256(array_to_string(list_transform(
        [*COLUMNS(* EXCLUDE (raw_id, created_at, batch_id, processing_status))],
        lambda field: coalesce(field, 'None')), '|')) AS data_hash
    FROM cover_raw
), arrays AS (
    SELECT poll_id, array_no, has_failed,
        is_inserted AND data_hash NOT IN (FROM history) AS is_new,
        list_transform(fields, lambda x: regexp_replace(x, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) AS trimmed
    FROM {{cover_feed_arrays}}
), judged AS (
    SELECT *, len(list_filter(trimmed, lambda text, place: trunc(CASE
        WHEN place = 11 THEN NULL
        WHEN place = 12 AND regexp_matches(text, '[Cc][0-9]')
            THEN regexp_extract(text, '[Cc]([0-9]+)', 1)::DOUBLE
        WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN text::DOUBLE
    END) NOT BETWEEN -2147483648 AND 2147483647)) > 0 AS overflows
    FROM arrays
), counts AS (
    SELECT poll_id, batch_id, count(array_no) > 0 AS usable, count(array_no) AS received,
        count(*) FILTER (is_new) AS inserted,
        count(*) FILTER (NOT is_new AND NOT has_failed) AS duplicates,
        count(*) FILTER (has_failed) AS failed,
        count(*) FILTER (is_new AND NOT overflows) AS converted,
        count(*) FILTER (is_new AND overflows) AS unconverted
    FROM (SELECT DISTINCT poll_id, batch_id FROM cover_feed) LEFT JOIN judged USING (poll_id)
    GROUP BY poll_id, batch_id
)
SELECT *,
    ((SELECT count(*) FROM cover_raw) + sum(inserted) OVER (ORDER BY poll_id))::BIGINT AS table_rows
FROM counts
