-- Each request once, with its body as JSON if that is an object.
SELECT DISTINCT request_id, service,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END
        AS content
FROM score_requests
