SELECT 'predictions' AS counter, model_name, model_version, prediction AS label, count(*) AS total
FROM serving_log WHERE error_type IS NULL GROUP BY model_name, model_version, prediction
UNION ALL
SELECT 'errors', model_name, NULL, error_type, count(*)
FROM serving_log WHERE error_type IS NOT NULL GROUP BY model_name, error_type
