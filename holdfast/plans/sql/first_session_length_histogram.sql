WITH users AS (
    SELECT target, first_session_length AS x,
        min(first_session_length) OVER () AS low, max(first_session_length) OVER () - low AS span
    FROM stored_features WHERE isfinite(first_session_length)
),
bins AS (SELECT *, unnest(range(if(span = 0, 1, 30)))::INTEGER AS bin_no FROM (SELECT DISTINCT low, span FROM users)),
placed AS (SELECT target, if(span = 0, 0, least(floor(30 * (x - low) / span), 29)) AS bin_no FROM users)
SELECT bins.bin_no, low + bins.bin_no * span / 30 AS bin_low, low + (bins.bin_no + 1) * span / 30 AS bin_high,
    count(*) FILTER (target = 0) AS retained, count(*) FILTER (target = 1) AS churned
FROM bins LEFT JOIN placed USING (bin_no)
GROUP BY ALL
