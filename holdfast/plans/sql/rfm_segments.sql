WITH users AS (
    SELECT user_id,
        floor((epoch_us((SELECT max(date) FROM bet_sessions)::TIMESTAMP) - epoch_us(max("timestamp")))
            / 86400e6)::BIGINT
            AS recency,
        count(*) AS frequency, round(coalesce(sum(deposit_amount), 0), 2) AS monetary
    FROM $numbered_sessions GROUP BY user_id
),
ranked AS (
    SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency) - 1 AS more_recent,
        row_number() OVER (ORDER BY frequency, user_id) AS f_rank,
        row_number() OVER (ORDER BY monetary, user_id) AS m_rank
    FROM users WHERE recency IS NOT NULL
),
scored AS (
    -- An interpolated edge lies below a value exactly if its position lies below the value's first position.
    SELECT user_id, recency, frequency, monetary,
        (5 - len([k FOR k IN [1, 2, 3, 4] IF k * (n - 1) < 5 * more_recent]))::INTEGER AS r_score,
        greatest(1, ceil(5 * (f_rank - 1) / greatest(n - 1, 1)))::INTEGER AS f_score,
        greatest(1, ceil(5 * (m_rank - 1) / greatest(n - 1, 1)))::INTEGER AS m_score
    FROM ranked
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_score, CASE
    WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
    WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal Customers'
    WHEN least(r_score, f_score, m_score) >= 3 THEN 'Potential Loyalists'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
    WHEN r_score <= 2 AND least(f_score, m_score) >= 3 THEN 'At Risk'
    WHEN greatest(r_score, f_score) <= 2 THEN 'Hibernating'
    ELSE 'Need Attention'
END AS segment
FROM scored
