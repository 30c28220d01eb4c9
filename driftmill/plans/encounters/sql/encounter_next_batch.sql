SELECT raw.line_no, raw.encounter_id, coalesce(raw.batch_id, backlog.batch_id) AS batch_id,
    backlog_no IS NOT NULL AS newly_tagged
FROM encounter_raw AS raw
LEFT JOIN {{encounter_backlog_batches}} AS backlog
    ON raw.line_no = backlog.line_no AND backlog_no <= 15000
