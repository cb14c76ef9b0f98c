WITH rows AS (
  SELECT rec_key, year, list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL) AS authors,
         coalesce(journal, booktitle, '') AS venue
  FROM bib_records
),
base AS (
  SELECT venue, count(*) AS records, count(DISTINCT rec_key) AS papers, min(year) AS first_year, max(year) AS last_year
  FROM rows GROUP BY venue
),
au AS (SELECT venue, count(DISTINCT a) AS authors FROM (SELECT venue, unnest(authors) AS a FROM rows) GROUP BY venue)
SELECT b.venue, b.records, b.papers, coalesce(au.authors, 0) AS authors, b.first_year, b.last_year
FROM base b LEFT JOIN au USING (venue)
