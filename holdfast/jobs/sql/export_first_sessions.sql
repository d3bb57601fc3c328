SELECT * EXCLUDE (session_no, total_sessions) FROM $first_sessions
