SELECT user_id,
    coalesce(sum(bet_amount), 0) AS total_bet_amount, avg(bet_amount) AS avg_bet_amount,
    stddev_samp(bet_amount) AS std_bet_amount, max(bet_amount) AS max_bet_amount, min(bet_amount) AS min_bet_amount,
    coalesce(sum(win_amount), 0) AS total_win_amount, avg(win_amount) AS avg_win_amount,
    max(win_amount) AS max_win_amount,
    coalesce(sum(net_result), 0) AS total_net_result, avg(net_result) AS avg_net_result,
    stddev_samp(net_result) AS std_net_result, max(net_result) AS max_net_result, min(net_result) AS min_net_result,
    sum(coalesce(deposit_amount, 0)) AS total_deposits, count(*) FILTER (deposit_amount > 0) AS deposit_count,
    avg(coalesce(deposit_amount, 0)) AS avg_deposit_amount,
    sum(coalesce(withdrawal_amount, 0)) AS total_withdrawals,
    count(*) FILTER (withdrawal_amount > 0) AS withdrawal_count,
    arg_max(lifetime_deposits, session_no) AS lifetime_deposits, arg_max(lifetime_bets, session_no) AS lifetime_bets,
    arg_max(avg_bet_size, session_no) AS lifetime_avg_bet_size,
    total_deposits - total_withdrawals AS net_deposits,
    total_win_amount / if(total_bet_amount = 0, 1, total_bet_amount) AS win_rate,
    total_net_result / if(total_bet_amount = 0, 1, total_bet_amount) AS return_on_bets,
    total_deposits / if(total_bet_amount = 0, 1, total_bet_amount) AS deposit_to_bet_ratio,
    count(*) FILTER (net_result > 0) / count(*) AS winning_session_rate
FROM $numbered_sessions
GROUP BY user_id
