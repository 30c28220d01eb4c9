SELECT line_no, encounter_id, (('0x' || left(md5(encounter_id), 8))::BIGINT % 100)::INT AS bucket,
    CASE WHEN bucket < 80 THEN 'train' WHEN bucket < 90 THEN 'val' ELSE 'test' END AS split
FROM encounter_raw
WHERE encounter_id IS NOT NULL
