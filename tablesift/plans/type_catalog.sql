-- Distinct inferred-type triples of the standing row-mode reports.
SELECT DISTINCT TIPO_ORACLE_PANDAS, SUGERENCIA_POSTGRES, SUGERENCIA_MONGODB
FROM report_columns WHERE report_id IN (SELECT report_id FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY TABLA ORDER BY written_at DESC, report_id DESC) AS rn,
         count(*) OVER (PARTITION BY TABLA) AS reports
  FROM (SELECT DISTINCT ON (report_id) * FROM report_summary)
) WHERE rn = 1) WHERE modo = 'NORMAL')
ORDER BY 1, 2, 3
