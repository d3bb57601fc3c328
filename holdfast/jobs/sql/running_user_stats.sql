-- The stored user table once every batch of sessions has been applied.
SELECT user_id, total_sessions, first_session, last_session, total_bet, avg_bet, total_deposits, total_withdrawals,
    vip_tier, country, churn
FROM $user_stats
