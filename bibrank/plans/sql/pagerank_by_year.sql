WITH pubs AS (
  SELECT year, list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL) AS authors,
         coalesce(journal, booktitle, '') AS venue
  FROM bib_records WHERE year IS NOT NULL
),
occ AS (SELECT year, unnest(authors) AS src, authors, venue FROM pubs),
e AS (
  SELECT DISTINCT year, src, dst
  FROM (SELECT year, src, unnest(list_concat([venue], list_filter(authors, lambda o: o <> src))) AS dst FROM occ)
),
deg AS (SELECT year, src, count(*) AS out_degree FROM e GROUP BY year, src),
links AS (SELECT e.*, deg.out_degree FROM e JOIN deg USING (year, src)),
r0 AS (SELECT year, src AS node, 1.0::DOUBLE AS rank FROM deg),
r1 AS (
  SELECT l.year, l.dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / l.out_degree) AS rank
  FROM links l JOIN r0 r ON l.src = r.node AND l.year = r.year GROUP BY l.year, l.dst
),
r2 AS (
  SELECT l.year, l.dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / l.out_degree) AS rank
  FROM links l JOIN r1 r ON l.src = r.node AND l.year = r.year GROUP BY l.year, l.dst
),
r3 AS (
  SELECT l.year, l.dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / l.out_degree) AS rank
  FROM links l JOIN r2 r ON l.src = r.node AND l.year = r.year GROUP BY l.year, l.dst
),
r4 AS (
  SELECT l.year, l.dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / l.out_degree) AS rank
  FROM links l JOIN r3 r ON l.src = r.node AND l.year = r.year GROUP BY l.year, l.dst
),
r5 AS (
  SELECT l.year, l.dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / l.out_degree) AS rank
  FROM links l JOIN r4 r ON l.src = r.node AND l.year = r.year GROUP BY l.year, l.dst
)
SELECT year, node, rank FROM r5
