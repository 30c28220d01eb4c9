SELECT *, (SELECT coalesce(max(batch_id), 0) FROM encounter_raw) + ceil(backlog_no / 15000)::BIGINT
    AS batch_id
FROM (
    SELECT line_no, encounter_id,
        row_number() OVER (ORDER BY encounter_id NULLS LAST, line_no) AS backlog_no
    FROM encounter_raw
    WHERE batch_id IS NULL
)
