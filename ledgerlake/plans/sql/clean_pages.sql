WITH a AS (SELECT page_id, regexp_replace(regexp_replace(regexp_replace(html, '(?is)<script\b.*?</script\s*>', '', 'g'),
             '(?is)<style\b.*?</style\s*>', '', 'g'), '<[^>]*>', '', 'g') AS t FROM pages),
b AS (SELECT page_id, replace(replace(replace(replace(replace(replace(t, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
             '&nbsp;', ' '), '&amp;', '&') AS t FROM a)
SELECT page_id, trim(regexp_replace(lower(regexp_replace(t, '[^\pL\pN\s]', ' ', 'g')), '\s+', ' ', 'g')) AS clean_text FROM b
