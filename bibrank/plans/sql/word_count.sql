SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(title, ' ')) AS word FROM bib_records WHERE title IS NOT NULL)
WHERE word <> '' GROUP BY word
