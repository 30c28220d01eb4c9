-- Every field of a request that holds a decimal number, quoted or not.
SELECT request_id, field, (content ->> field)::DOUBLE AS number
FROM (SELECT *, unnest(json_keys(content)) AS field FROM {{request_objects}})
WHERE regexp_full_match(content ->> field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
