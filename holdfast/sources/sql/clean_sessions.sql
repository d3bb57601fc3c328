-- The session table with NaN as null.
SELECT * REPLACE (
    if(isnan(user_age), NULL, user_age) AS user_age,
    if(isnan(bet_amount), NULL, bet_amount) AS bet_amount,
    if(isnan(win_amount), NULL, win_amount) AS win_amount,
    if(isnan(net_result), NULL, net_result) AS net_result,
    if(isnan(session_length_minutes), NULL, session_length_minutes) AS session_length_minutes,
    if(isnan(deposit_amount), NULL, deposit_amount) AS deposit_amount,
    if(isnan(withdrawal_amount), NULL, withdrawal_amount) AS withdrawal_amount,
    if(isnan(previous_session_gap_hours), NULL, previous_session_gap_hours) AS previous_session_gap_hours,
    if(isnan(lifetime_deposits), NULL, lifetime_deposits) AS lifetime_deposits,
    if(isnan(lifetime_bets), NULL, lifetime_bets) AS lifetime_bets,
    if(isnan(avg_bet_size), NULL, avg_bet_size) AS avg_bet_size
)
FROM bet_sessions
