-- Per model and threshold from 10% to 89%: the confusion counts and the metrics that can be tuned.
WITH counts AS (
    SELECT model_name, threshold_pct::INTEGER AS threshold_pct,
        count(*) FILTER (actual = 1 AND probability >= threshold_pct / 100) AS tp,
        count(*) FILTER (actual = 0 AND probability >= threshold_pct / 100) AS fp,
        count(*) FILTER (actual = 1 AND probability < threshold_pct / 100) AS fn,
        count(*) FILTER (actual = 0 AND probability < threshold_pct / 100) AS tn
    FROM (SELECT *, unnest(range(10, 90)) AS threshold_pct FROM $predictions)
    GROUP BY ALL
)
SELECT *,
    2 * tp / greatest(2 * tp + fn + fp, 1) AS f1,
    5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2,
    (tp * greatest(fp + tn, 1) - fp * greatest(tp + fn, 1)) / (greatest(fp + tn, 1) * greatest(tp + fn, 1)) AS youden
FROM counts
