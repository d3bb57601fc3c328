WITH counts AS $confusion_counts,
sides AS (
    SELECT model_name, 'churned' AS row_name, tp AS hits, fp AS alarms, fn AS misses, tn AS others FROM counts
    UNION ALL SELECT model_name, 'retained', tn, fn, fp, tp FROM counts
),
classes AS (
    SELECT model_name, row_name, hits / greatest(hits + alarms, 1) AS precision,
        hits / greatest(hits + misses, 1) AS recall,
        2 * hits / greatest(2 * hits + alarms + misses, 1) AS f1, hits + misses AS support,
        (hits + others) / (hits + alarms + misses + others) AS accuracy
    FROM sides
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
