WITH flags AS (
  SELECT rec_type, count(*) AS rows,
         sum(CASE WHEN len(list_filter(coalesce(authors, []::VARCHAR[]), lambda a: a IS NOT NULL)) = 0 THEN 1 ELSE 0 END) AS no_authors,
         sum(CASE WHEN journal IS NULL AND booktitle IS NULL THEN 1 ELSE 0 END) AS no_venue,
         sum(CASE WHEN ingest_ts >= mdate::TIMESTAMPTZ + INTERVAL 72 HOUR THEN 1 ELSE 0 END) AS late_rows
  FROM bib_records GROUP BY rec_type
),
distinct_rows AS (SELECT DISTINCT * FROM bib_records),
per_key AS (
  SELECT rec_type, rec_key, count(*) AS n, count(DISTINCT mdate) AS versions
  FROM distinct_rows GROUP BY rec_type, rec_key
),
keys AS (
  SELECT rec_type, count(*) AS keys, sum(n) AS distinct_rows,
         sum(CASE WHEN versions >= 2 THEN 1 ELSE 0 END) AS versioned_keys
  FROM per_key GROUP BY rec_type
)
SELECT f.rec_type, f.rows, k.keys, f.rows - k.distinct_rows AS repeated_rows, k.versioned_keys,
       f.no_authors, f.no_venue, f.late_rows
FROM flags f JOIN keys k USING (rec_type)
