SELECT * EXCLUDE (session_no, total_sessions) FROM $numbered_sessions WHERE total_sessions >= 3
