WITH lines AS $export_fields,
openings AS (
    SELECT record.file_name, record.line_no,
        record.fields[list_position(header.fields, 'account_created_at')] AS text,
        CASE WHEN regexp_full_match(text,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
        THEN epoch(try_cast(text[:19] AS TIMESTAMP)) - if(length(text) = 25,
            try_cast(text[20] || '60' AS INTEGER)
                * (60 * try_cast(text[21:22] AS INTEGER) + try_cast(text[24:] AS INTEGER)), 0)
        END AS opened
    FROM lines record JOIN lines header ON header.file_name = record.file_name AND header.is_header
), records AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" NULLS LAST, file_name, line_no) AS record_no
    FROM $load_sessions JOIN openings USING (file_name, line_no)
    WHERE user_id IS NOT NULL
), firsts AS (
    SELECT *, 1 - max(if(record_no > 1 AND deposit_amount > 0, 1, 0)) OVER (PARTITION BY user_id) AS churn
    FROM records
    QUALIFY record_no = 1
)
SELECT user_id,
    coalesce(hour, 0) AS first_session_hour,
    coalesce(day_of_week, 0) AS first_session_day_of_week,
    coalesce(is_weekend, 0) AS first_session_weekend,
    coalesce(is_holiday, 0) AS first_session_holiday,
    coalesce(bet_amount, 0) AS first_session_bet_amount,
    coalesce(win_amount, 0) AS first_session_win_amount,
    coalesce(net_result, 0) AS first_session_net_result,
    if(net_result > 0, 1, 0) AS first_session_won,
    coalesce(session_length_minutes, 0) AS first_session_length,
    coalesce(games_played, 0) AS first_session_games_played,
    coalesce(bonus_used, 0) AS first_session_bonus_used,
    if(deposit_amount > 0, 1, 0) AS first_session_deposited,
    coalesce(deposit_amount, 0) AS first_session_deposit_amount,
    if(withdrawal_amount > 0, 1, 0) AS first_session_withdrew,
    coalesce(user_age, median(user_age) OVER (), 0) AS first_session_user_age,
    coalesce(floor((epoch("timestamp") - opened) / 86400), 0)::INTEGER AS first_session_account_age,
    coalesce(list_position(['silver', 'gold', 'platinum', 'diamond'], vip_tier), 0) AS first_session_vip_tier_encoded,
    device_type AS device_flag, game_type AS game_type_flag, coalesce(campaign_type, 'none') AS campaign_flag,
    if(sport_type IS NULL, 0, 1) AS first_session_is_sports, churn
FROM firsts
