SELECT user_id, hour AS first_session_hour, day_of_week AS first_session_day_of_week,
    top_hour AS preferred_hour, top_day AS preferred_day,
    sin(2 * pi() * hour / 24) AS first_session_hour_sin, cos(2 * pi() * hour / 24) AS first_session_hour_cos,
    sin(2 * pi() * top_hour / 24) AS preferred_hour_sin, cos(2 * pi() * top_hour / 24) AS preferred_hour_cos,
    sin(2 * pi() * day_of_week / 7) AS first_session_dow_sin, cos(2 * pi() * day_of_week / 7) AS first_session_dow_cos,
    sin(2 * pi() * top_day / 7) AS preferred_day_sin, cos(2 * pi() * top_day / 7) AS preferred_day_cos
FROM $first_sessions LEFT JOIN $favourites USING (user_id)
