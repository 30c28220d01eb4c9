WITH decoded AS (
    SELECT score_id,
        CASE WHEN len(scores) = 1 THEN (scores[1] > 0.5)::INT
            ELSE list_position(scores, list_max(scores)) - 1 END AS predicted_class,
        CASE WHEN len(scores) = 1 THEN ['Negative', 'Positive']
            WHEN len(class_names) = len(scores) AND list_count(class_names) = len(scores)
                THEN class_names
            ELSE range(len(scores))::VARCHAR[] END AS labels,
        CASE WHEN len(scores) = 1 THEN [1 - scores[1], scores[1]] ELSE scores END AS probabilities
    FROM holdout_scores
    WHERE len(scores) > 0 AND len(list_filter(scores, lambda x: isfinite(x))) = len(scores)
)
SELECT score_id, predicted_class, labels[predicted_class + 1] AS predicted_label,
    probabilities[predicted_class + 1] AS confidence, labels, probabilities
FROM decoded
