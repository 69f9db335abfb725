-- uses: current_pages
-- SQL cannot walk a tree, so the definitions built on this find content by the site's class names.
-- Entities that could be taken for tags are left for the last step.
SELECT page_id, c.game_key, view_name,
    regexp_replace(html, '<script.*?</script>|<!--.*?-->', '', 'gs')
        .replace('&#x27;', '''').replace('&quot;', '"').replace('&nbsp;', chr(160)) AS markup
FROM current_pages c JOIN game_pages USING (page_id)
