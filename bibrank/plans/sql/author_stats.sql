WITH rows AS (
  SELECT rec_key, year, list_distinct(list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL)) AS authors,
         coalesce(journal, booktitle, '') AS venue
  FROM bib_records
),
occ AS (SELECT rec_key, year, venue, authors, unnest(authors) AS author FROM rows),
base AS (
  SELECT author, count(DISTINCT rec_key) AS papers, count(DISTINCT venue) AS venues,
         min(year) AS first_year, max(year) AS last_year
  FROM occ GROUP BY author
),
co AS (
  SELECT author, count(DISTINCT other) AS coauthors
  FROM (SELECT author, unnest(list_filter(authors, lambda o: o <> author)) AS other FROM occ)
  GROUP BY author
)
SELECT b.author, b.papers, coalesce(co.coauthors, 0) AS coauthors, b.venues, b.first_year, b.last_year
FROM base b LEFT JOIN co USING (author)
