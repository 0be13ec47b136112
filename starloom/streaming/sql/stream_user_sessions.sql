SELECT user_sk, session_start, session_end, events FROM ({{user_sessions}})
