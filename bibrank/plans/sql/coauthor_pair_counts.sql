WITH rows AS (
  SELECT rec_key, list_distinct(list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL)) AS authors
  FROM bib_records
),
occ AS (SELECT rec_key, authors, unnest(authors) AS author_a FROM rows),
pairs AS (
  SELECT DISTINCT rec_key, author_a, author_b
  FROM (SELECT rec_key, author_a, unnest(list_filter(authors, lambda b: b > author_a)) AS author_b FROM occ)
),
counts AS (SELECT author_a, author_b, count(*) AS papers FROM pairs GROUP BY author_a, author_b)
SELECT author_a, author_b, papers FROM counts
