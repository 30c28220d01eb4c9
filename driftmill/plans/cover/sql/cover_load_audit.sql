SELECT poll_id, batch_id, count(array_no) > 0 AS usable, count(array_no) AS received,
    count(*) FILTER (is_inserted) AS inserted,
    count(*) FILTER (NOT is_inserted AND NOT has_failed) AS duplicates,
    count(*) FILTER (has_failed) AS failed
FROM (SELECT DISTINCT poll_id, batch_id FROM cover_feed)
LEFT JOIN {{cover_feed_arrays}} USING (poll_id, batch_id)
GROUP BY poll_id, batch_id
