-- The standing report of each table: latest written_at, then greatest report_id.
SELECT TABLA, report_id, modo, written_at, CAST(reports AS BIGINT) AS reports FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY TABLA ORDER BY written_at DESC, report_id DESC) AS rn,
         count(*) OVER (PARTITION BY TABLA) AS reports
  FROM (SELECT DISTINCT ON (report_id) * FROM report_summary)
) WHERE rn = 1)
