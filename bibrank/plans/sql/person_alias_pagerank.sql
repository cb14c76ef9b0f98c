WITH spellings AS (
  SELECT person_key, names[1] AS main, unnest(names) AS name FROM person_records
),
aliases AS (
  SELECT name, min(main) AS person FROM spellings WHERE name IS NOT NULL
  GROUP BY name HAVING count(DISTINCT person_key) = 1
),
base AS (
  SELECT row_number() OVER () AS rid,
         list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL) AS authors,
         coalesce(journal, booktitle, '') AS venue
  FROM bib_records
),
occ0 AS (SELECT rid, venue, unnest(authors) AS name, generate_subscripts(authors, 1) AS pos FROM base),
pubs AS (
  SELECT o.rid, any_value(o.venue) AS venue, list(coalesce(a.person, o.name) ORDER BY o.pos) AS authors
  FROM occ0 o LEFT JOIN aliases a ON o.name = a.name GROUP BY o.rid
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
),
owners AS (
  SELECT names[1] AS node, count(DISTINCT person_key) AS n, min(person_key) AS k
  FROM person_records WHERE names[1] IS NOT NULL GROUP BY 1
)
SELECT r.node, r.rank, CASE WHEN o.n = 1 THEN o.k END AS person_key FROM r5 r LEFT JOIN owners o USING (node)
