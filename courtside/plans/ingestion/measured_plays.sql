-- uses: action_values
SELECT p.*, v.*
FROM (SELECT DISTINCT * FROM plays) p
JOIN action_values v ON v.word = if(p.action IN (SELECT word FROM action_values), p.action, '')
