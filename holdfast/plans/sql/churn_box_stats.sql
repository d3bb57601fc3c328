WITH cells AS (
    UNPIVOT (SELECT churn, total_sessions::DOUBLE AS total_sessions, net_result AS first_net_result
    FROM $first_sessions)
    ON total_sessions, first_net_result INTO NAME measure VALUE value
),
boxes AS (
    SELECT measure, churn, count(*) AS n,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM cells GROUP BY ALL
),
fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM cells JOIN boxes USING (measure, churn)
)
SELECT measure, churn, n, q1, median, q3, min(value) FILTER (is_inside) AS whisker_low,
    max(value) FILTER (is_inside) AS whisker_high, count(*) FILTER (NOT is_inside) AS outliers
FROM fenced
GROUP BY ALL
