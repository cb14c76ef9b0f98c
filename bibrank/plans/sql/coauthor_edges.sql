WITH pubs AS (
  SELECT list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL) AS authors
  FROM bib_records
),
occ AS (SELECT unnest(authors) AS src, authors FROM pubs)
SELECT src, unnest(list_filter(authors, lambda o: o <> src)) AS dst FROM occ
