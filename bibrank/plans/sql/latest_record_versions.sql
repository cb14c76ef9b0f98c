WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_key ORDER BY mdate DESC) AS rn FROM bib_records
  ) WHERE rn = 1
)
SELECT * REPLACE (timezone('UTC', ingest_ts) AS ingest_ts) FROM latest
