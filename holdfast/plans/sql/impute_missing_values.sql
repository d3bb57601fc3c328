SELECT user_id,
    coalesce(COLUMNS('^first_session_(game_type|device|country|payment_method|vip_tier|campaign)'), 'unknown'),
    coalesce(
        COLUMNS('_(hour|week|weekend|holiday|sports|age|used|amount|result|won|length|played|deposited|withdrew)$'),
        median(
            COLUMNS('_(hour|week|weekend|holiday|sports|age|used|amount|result|won|length|played|deposited|withdrew)$')
        ) OVER ()
    )
FROM $feature_matrix
