-- uses: action_values, page_plays
SELECT p.*, v.*
FROM page_plays p JOIN action_values v ON v.word = if(p.action IN (SELECT word FROM action_values), p.action, '')
