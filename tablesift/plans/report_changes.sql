WITH r AS (
  SELECT *, CAST(replace(INDICE_CALIDAD, '%', '') AS DOUBLE) AS indice,
         row_number() OVER (PARTITION BY TABLA, modo ORDER BY written_at DESC, report_id DESC) AS age
  FROM (SELECT DISTINCT ON (report_id) * FROM report_summary))
SELECT a.TABLA, a.modo, a.report_id, b.report_id AS previous_report_id, a.TOTAL_FILAS_ORACLE - b.TOTAL_FILAS_ORACLE AS filas_diff,
       a.FILAS_CON_ERROR - b.FILAS_CON_ERROR AS errores_diff, a.COLUMNAS_MUERTAS - b.COLUMNAS_MUERTAS AS muertas_diff,
       round(a.indice - b.indice, 2) AS indice_diff,
       ARRAY(SELECT DISTINCT x.COLUMNA FROM report_columns x JOIN report_columns y USING (COLUMNA)
             WHERE x.report_id = a.report_id AND y.report_id = b.report_id AND x.ESTADO_COLUMNA = 'MUERTA (BORRAR)'
               AND y.ESTADO_COLUMNA = 'ACTIVA' ORDER BY x.COLUMNA) AS columnas_perdidas
FROM r a JOIN r b ON a.TABLA = b.TABLA AND a.modo = b.modo AND a.age = 1 AND b.age = 2
