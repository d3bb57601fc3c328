WITH users AS (
    SELECT count(*) AS x, min(count(*)) OVER () AS low, max(count(*)) OVER () - low AS span
    FROM bet_sessions WHERE user_id IS NOT NULL GROUP BY user_id
),
bins AS (SELECT *, unnest(range(if(span = 0, 1, 30)))::INTEGER AS bin_no FROM (SELECT DISTINCT low, span FROM users)),
placed AS (SELECT x, if(span = 0, 0, least(floor(30 * (x - low) / span), 29)) AS bin_no FROM users)
SELECT bins.bin_no, low + bins.bin_no * span / 30 AS bin_low, low + (bins.bin_no + 1) * span / 30 AS bin_high,
    count(x) AS users,
    (SELECT avg(x) FROM users) AS mean_sessions, (SELECT median(x) FROM users) AS median_sessions
FROM bins LEFT JOIN placed USING (bin_no)
GROUP BY bins.bin_no, low, span
