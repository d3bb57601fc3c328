WITH users AS (
    SELECT model_name, probability AS x, min(probability) OVER model AS low, max(probability) OVER model - low AS span
    FROM $scores WINDOW model AS (PARTITION BY model_name)
),
bins AS (
    SELECT *, unnest(range(if(span = 0, 1, 50)))::INTEGER AS bin_no
    FROM (SELECT DISTINCT model_name, low, span FROM users)
),
placed AS (SELECT model_name, x, if(span = 0, 0, least(floor(50 * (x - low) / span), 49)) AS bin_no FROM users)
SELECT model_name, bins.bin_no, low + bins.bin_no * span / 50 AS bin_low,
    low + (bins.bin_no + 1) * span / 50 AS bin_high,
    count(x) AS users
FROM bins LEFT JOIN placed USING (model_name, bin_no)
GROUP BY ALL
