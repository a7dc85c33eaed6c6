-- Notices standing in empty CLEAN or DIRTY sections of standing row-mode reports.
SELECT TABLA, 'CLEAN' AS section, 'Sin registros que cumplan las reglas de integridad' AS INFO
FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY TABLA ORDER BY written_at DESC, report_id DESC) AS rn,
         count(*) OVER (PARTITION BY TABLA) AS reports
  FROM (SELECT DISTINCT ON (report_id) * FROM report_summary)
) WHERE rn = 1) WHERE modo = 'NORMAL' AND FILAS_LIMPIAS = 0
UNION ALL
SELECT TABLA, 'DIRTY', 'No se detectaron errores de integridad ni caracteres corruptos'
FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY TABLA ORDER BY written_at DESC, report_id DESC) AS rn,
         count(*) OVER (PARTITION BY TABLA) AS reports
  FROM (SELECT DISTINCT ON (report_id) * FROM report_summary)
) WHERE rn = 1) WHERE modo = 'NORMAL' AND FILAS_CON_ERROR = 0
