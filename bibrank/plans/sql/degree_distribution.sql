WITH pubs AS (
  SELECT list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL) AS authors,
         coalesce(journal, booktitle, '') AS venue
  FROM bib_records
),
occ AS (SELECT unnest(authors) AS src, authors, venue FROM pubs),
e AS (
  SELECT DISTINCT src, dst
  FROM (SELECT src, unnest(list_concat([venue], list_filter(authors, lambda o: o <> src))) AS dst FROM occ)
),
deg AS (SELECT src, count(*) AS out_degree FROM e GROUP BY src),
links AS (SELECT e.src, e.dst, deg.out_degree FROM e JOIN deg USING (src)),
r0 AS (SELECT src AS node, 1.0::DOUBLE AS rank FROM deg)
SELECT out_degree, count(*) AS nodes FROM deg GROUP BY out_degree
