-- After every batch is merged, one current report per table.
SELECT TABLA, report_id, modo, written_at FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY TABLA ORDER BY written_at DESC, report_id DESC) AS rn,
         count(*) OVER (PARTITION BY TABLA) AS reports
  FROM (SELECT DISTINCT ON (report_id) * FROM report_summary)
) WHERE rn = 1)
