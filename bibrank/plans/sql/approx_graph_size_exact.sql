WITH pubs AS (
  SELECT list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL) AS authors,
         coalesce(journal, booktitle, '') AS venue
  FROM bib_records
),
occ AS (SELECT unnest(authors) AS src, authors, venue FROM pubs),
e AS (
  SELECT DISTINCT src, dst
  FROM (SELECT src, unnest(list_concat([venue], list_filter(authors, lambda o: o <> src))) AS dst FROM occ)
)
SELECT (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e))::DOUBLE AS nodes,
       (SELECT count(*) FROM e)::DOUBLE AS edges,
       (SELECT count(DISTINCT src) FROM occ)::DOUBLE AS authors
