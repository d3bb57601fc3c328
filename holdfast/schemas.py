"""Column names and data types shared by the library's tables."""

# Session table schema, in column order. Timestamps have no time zone and represent UTC.
SESSION_COLUMNS = {
    "user_id": "string",
    "session_id": "string",
    "timestamp": "timestamp_ntz",
    "date": "date",
    "hour": "int",
    "day_of_week": "int",
    "is_weekend": "int",
    "is_holiday": "int",
    "game_type": "string",
    "sport_type": "string",
    "country": "string",
    "device_type": "string",
    "payment_method": "string",
    "user_age": "double",
    "account_age_days": "int",
    "vip_tier": "string",
    "campaign_type": "string",
    "bet_amount": "double",
    "win_amount": "double",
    "net_result": "double",
    "session_length_minutes": "double",
    "games_played": "int",
    "bonus_used": "int",
    "deposit_amount": "double",
    "withdrawal_amount": "double",
    "previous_session_gap_hours": "double",
    "lifetime_deposits": "double",
    "lifetime_bets": "double",
    "avg_bet_size": "double",
}
SESSION_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in SESSION_COLUMNS.items())

FLAG_COLUMNS = ("is_weekend", "is_holiday", "bonus_used")
CATEGORY_COLUMNS = (
    "game_type",
    "sport_type",
    "country",
    "device_type",
    "payment_method",
    "vip_tier",
    "campaign_type",
)

# Ordinal encoding of VIP tiers in feature tables, from lowest to highest.
TIER_LEVELS = {"bronze": 1, "silver": 2, "gold": 3, "platinum": 4, "diamond": 5}

# Every model feature describes a user's first session and uses this prefix.
FEATURE_PREFIX = "first_session_"
