SELECT user_id, session_no, session_id, "timestamp", session_no = 1 AS is_first_session FROM $numbered_sessions
