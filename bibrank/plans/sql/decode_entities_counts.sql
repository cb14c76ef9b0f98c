SELECT raw, count(*) AS occurrences
FROM (SELECT unnest(list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL)) AS raw FROM bib_records)
GROUP BY raw
