WITH pubs AS (
  SELECT list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL) AS authors,
         coalesce(journal, booktitle, '') AS venue
  FROM bib_records
)
SELECT venue, count(DISTINCT a)::DOUBLE AS authors
FROM (SELECT venue, unnest(CASE WHEN len(authors) = 0 THEN [NULL::VARCHAR] ELSE authors END) AS a FROM pubs)
GROUP BY venue
