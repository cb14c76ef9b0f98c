WITH v AS (
  SELECT coalesce(journal, booktitle) AS venue, count(*) AS records
  FROM bib_records WHERE coalesce(journal, booktitle) IS NOT NULL GROUP BY 1
),
unknown AS (SELECT * FROM v WHERE venue NOT IN (SELECT venue_name FROM venue_catalog)),
loose AS (
  SELECT lower(trim(regexp_replace(venue_name, '\s+', ' ', 'g'))) AS k, count(*) AS n, min(venue_name) AS name
  FROM venue_catalog GROUP BY 1
)
SELECT u.venue, u.records, CASE WHEN l.n = 1 THEN l.name END AS close_match
FROM unknown u LEFT JOIN loose l ON lower(trim(regexp_replace(u.venue, '\s+', ' ', 'g'))) = l.k
