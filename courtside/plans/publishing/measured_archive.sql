-- uses: action_values, event_log_replace
SELECT p.*, v.*
FROM event_log_replace p JOIN action_values v ON v.word = if(p.action IN (SELECT word FROM action_values), p.action, '')
