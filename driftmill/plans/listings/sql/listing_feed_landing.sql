WITH polls AS (
    SELECT DISTINCT poll_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS content
    FROM listing_feed
    WHERE http_status = 200
), envelopes AS MATERIALIZED (
    SELECT poll_id, received_at, content -> 'group_number' AS group_number,
        content ->> 'day' AS feed_day, content -> 'batch_number' AS batch_number,
        content -> '$.data[*]' AS items
    FROM polls
    WHERE json_type(content, 'data') = 'ARRAY' AND json_type(content, 'day') = 'VARCHAR'
        AND json_type(content, 'group_number') IN ('BIGINT', 'UBIGINT')
        AND json_type(content, 'batch_number') IN ('BIGINT', 'UBIGINT')
), records AS (
    SELECT * EXCLUDE (items), unnest(items) AS record, unnest(range(len(items))) AS position
    FROM envelopes
), sound AS (
    SELECT * FROM records
    QUALIFY bool_and(
        json_type(record) = 'OBJECT'
        AND list_has_all(['NULL', 'VARCHAR'],
            json_type(record, ['status', 'city', 'state', 'prev_sold_date']))
        AND list_has_all(['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'], json_type(record,
            ['brokered_by', 'price', 'bed', 'bath', 'acre_lot', 'street', 'zip_code', 'house_size']))
    ) OVER (PARTITION BY poll_id)
)
SELECT
    (SELECT coalesce(max(listing_id), 0) FROM listing_raw)
        + row_number() OVER (ORDER BY poll_id, position) AS listing_id,
    (SELECT coalesce(max(batch_id), 0) FROM listing_raw)
        + dense_rank() OVER (ORDER BY poll_id) AS batch_id,
    group_number::INT AS group_number, feed_day, batch_number::INT AS batch_number,
    received_at AS ingestion_ts,
    (record ->> 'brokered_by')::DOUBLE AS brokered_by, record ->> 'status' AS status,
    (record ->> 'price')::DOUBLE AS price, (record ->> 'bed')::DOUBLE AS bed,
    (record ->> 'bath')::DOUBLE AS bath, (record ->> 'acre_lot')::DOUBLE AS acre_lot,
    (record ->> 'street')::DOUBLE AS street, record ->> 'city' AS city, record ->> 'state' AS state,
    (record ->> 'zip_code')::DOUBLE AS zip_code, (record ->> 'house_size')::DOUBLE AS house_size,
    CASE WHEN regexp_full_match(record ->> 'prev_sold_date', '\d{4}-\d\d-\d\d')
        THEN try_cast(record ->> 'prev_sold_date' AS DATE) END AS prev_sold_date
FROM sound
