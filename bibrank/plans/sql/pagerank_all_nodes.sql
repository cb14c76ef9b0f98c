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
r0 AS (SELECT src AS node, 1.0::DOUBLE AS rank FROM deg),
nodes AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
a0 AS (SELECT * FROM r0),
a1 AS (
  SELECT n.node, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(t.total, 0.0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT l.dst AS node, sum(r.rank / l.out_degree) AS total
    FROM links l JOIN a0 r ON l.src = r.node GROUP BY l.dst
  ) t USING (node)
),
a2 AS (
  SELECT n.node, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(t.total, 0.0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT l.dst AS node, sum(r.rank / l.out_degree) AS total
    FROM links l JOIN a1 r ON l.src = r.node GROUP BY l.dst
  ) t USING (node)
),
a3 AS (
  SELECT n.node, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(t.total, 0.0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT l.dst AS node, sum(r.rank / l.out_degree) AS total
    FROM links l JOIN a2 r ON l.src = r.node GROUP BY l.dst
  ) t USING (node)
),
a4 AS (
  SELECT n.node, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(t.total, 0.0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT l.dst AS node, sum(r.rank / l.out_degree) AS total
    FROM links l JOIN a3 r ON l.src = r.node GROUP BY l.dst
  ) t USING (node)
),
a5 AS (
  SELECT n.node, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(t.total, 0.0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT l.dst AS node, sum(r.rank / l.out_degree) AS total
    FROM links l JOIN a4 r ON l.src = r.node GROUP BY l.dst
  ) t USING (node)
)
SELECT node, rank FROM a5
