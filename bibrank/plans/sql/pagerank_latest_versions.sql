WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_key ORDER BY mdate DESC) AS rn FROM bib_records
  ) WHERE rn = 1
),
pubs AS (
  SELECT list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL) AS authors,
         coalesce(journal, booktitle, '') AS venue
  FROM latest
),
occ AS (SELECT unnest(authors) AS src, authors, venue FROM pubs),
e AS (
  SELECT DISTINCT src, dst
  FROM (SELECT src, unnest(list_concat([venue], list_filter(authors, lambda o: o <> src))) AS dst FROM occ)
),
deg AS (SELECT src, count(*) AS out_degree FROM e GROUP BY src),
links AS (SELECT e.*, deg.out_degree FROM e JOIN deg USING (src)),
r0 AS (SELECT src AS node, 1.0::DOUBLE AS rank FROM deg),
r1 AS (
  SELECT l.dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / l.out_degree) AS rank
  FROM links l JOIN r0 r ON l.src = r.node GROUP BY l.dst
),
r2 AS (
  SELECT l.dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / l.out_degree) AS rank
  FROM links l JOIN r1 r ON l.src = r.node GROUP BY l.dst
),
r3 AS (
  SELECT l.dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / l.out_degree) AS rank
  FROM links l JOIN r2 r ON l.src = r.node GROUP BY l.dst
),
r4 AS (
  SELECT l.dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / l.out_degree) AS rank
  FROM links l JOIN r3 r ON l.src = r.node GROUP BY l.dst
),
r5 AS (
  SELECT l.dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / l.out_degree) AS rank
  FROM links l JOIN r4 r ON l.src = r.node GROUP BY l.dst
)
SELECT node, rank FROM r5
