-- The retention curve of all users (null tier) and of each large enough VIP tier.
WITH users AS (
    SELECT vip_tier, churn, (epoch_us(last_session) - epoch_us(first_session)) // 86400000000 AS duration_days
    FROM $user_stats WHERE first_session IS NOT NULL
),
members AS (
    SELECT * FROM users WHERE vip_tier IN ('bronze', 'silver', 'gold', 'platinum', 'diamond')
    QUALIFY count(*) OVER (PARTITION BY vip_tier) > 10
    UNION ALL SELECT * REPLACE (NULL AS vip_tier) FROM users
),
days AS (
    SELECT vip_tier, duration_days,
        (sum(count(*)) OVER (PARTITION BY vip_tier ORDER BY duration_days DESC))::BIGINT AS at_risk,
        sum(churn)::BIGINT AS events, sum(1 - churn)::BIGINT AS censored
    FROM members GROUP BY vip_tier, duration_days
),
curves AS (
    SELECT *, product(1 - events / at_risk) OVER so_far AS survival,
        sum(events / nullif(at_risk * (at_risk - events), 0)) OVER so_far AS variance
    FROM days WINDOW so_far AS (PARTITION BY vip_tier ORDER BY duration_days)
),
bands AS (
    SELECT *, CASE WHEN survival IN (0, 1) THEN 1 ELSE exp(1.959964 * sqrt(variance) / -ln(survival)) END AS k
    FROM curves
)
SELECT * EXCLUDE (variance, k), pow(survival, k) AS ci_lower, pow(survival, 1 / k) AS ci_upper FROM bands
