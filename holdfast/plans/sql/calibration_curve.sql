SELECT model_name, (1 + len([k FOR k IN range(1, 10) IF probability > k / 10]))::INTEGER AS bin_no,
    count(*) AS users, avg(probability) AS mean_probability, avg(actual) AS positive_share
FROM $predictions
GROUP BY model_name, bin_no
