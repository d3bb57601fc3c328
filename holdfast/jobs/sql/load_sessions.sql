SELECT file_name, line_no, field['user_id'] AS user_id, field['session_id'] AS session_id,
    field['timestamp'][:19]::TIMESTAMP - to_minutes(CASE WHEN length(field['timestamp']) = 25
        THEN (field['timestamp'][20] || '1')::INTEGER
            * (60 * field['timestamp'][21:22]::INTEGER + field['timestamp'][24:]::INTEGER)
        ELSE 0 END) AS "timestamp",
    field['date']::DATE AS date,
    field['hour']::INTEGER AS hour,
    field['day_of_week']::INTEGER AS day_of_week,
    field['is_weekend']::BOOLEAN::INTEGER AS is_weekend,
    field['is_holiday']::BOOLEAN::INTEGER AS is_holiday,
    field['game_type'] AS game_type,
    field['sport_type'] AS sport_type,
    field['country'] AS country,
    field['device_type'] AS device_type,
    field['payment_method'] AS payment_method,
    field['user_age']::DOUBLE AS user_age,
    field['account_age_days']::INTEGER AS account_age_days,
    field['vip_tier'] AS vip_tier,
    field['campaign_type'] AS campaign_type,
    field['bet_amount']::DOUBLE AS bet_amount,
    field['win_amount']::DOUBLE AS win_amount,
    field['net_result']::DOUBLE AS net_result,
    field['session_length_minutes']::DOUBLE AS session_length_minutes,
    field['games_played']::INTEGER AS games_played,
    field['bonus_used']::BOOLEAN::INTEGER AS bonus_used,
    field['deposit_amount']::DOUBLE AS deposit_amount,
    field['withdrawal_amount']::DOUBLE AS withdrawal_amount,
    field['previous_session_gap_hours']::DOUBLE AS previous_session_gap_hours,
    field['lifetime_deposits']::DOUBLE AS lifetime_deposits,
    field['lifetime_bets']::DOUBLE AS lifetime_bets,
    field['avg_bet_size']::DOUBLE AS avg_bet_size
FROM $export_records
WHERE problem IS NULL
