WITH w AS (SELECT unnest(regexp_split_to_array(text, '\s+')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY word
