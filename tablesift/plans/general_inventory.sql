-- Stored values of each table's standing report.
SELECT TABLA, modo, TOTAL_FILAS_ORACLE, PESO_ESTIMADO_MB, FILAS_LIMPIAS, FILAS_CON_ERROR, COLUMNAS_TOTALES,
       COLUMNAS_MUERTAS, SENSIBLE, INDICE_CALIDAD
FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY TABLA ORDER BY written_at DESC, report_id DESC) AS rn,
         count(*) OVER (PARTITION BY TABLA) AS reports
  FROM (SELECT DISTINCT ON (report_id) * FROM report_summary)
) WHERE rn = 1)
