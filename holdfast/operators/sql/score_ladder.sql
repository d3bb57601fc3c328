-- Per model and distinct probability: the churners and other users who score at least that.
SELECT model_name, probability AS threshold,
    row_number() OVER downwards AS point_no,
    sum(actual)::BIGINT AS gain,
    (sum(sum(actual)) OVER downwards)::BIGINT AS tp,
    (sum(sum(1 - actual)) OVER downwards)::BIGINT AS fp,
    (sum(sum(actual)) OVER (PARTITION BY model_name))::BIGINT AS positives,
    (sum(sum(1 - actual)) OVER (PARTITION BY model_name))::BIGINT AS negatives
FROM $predictions
GROUP BY model_name, probability
WINDOW downwards AS (PARTITION BY model_name ORDER BY probability DESC)
