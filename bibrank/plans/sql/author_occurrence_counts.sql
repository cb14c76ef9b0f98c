SELECT author, count(*) AS n
FROM (SELECT unnest(list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL)) AS author FROM bib_records)
GROUP BY author
