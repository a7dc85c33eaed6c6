-- Rows read back per table and section: one summary, one row per declared column.
SELECT TABLA, section, CAST(rows AS BIGINT) AS rows FROM (
  SELECT table_name AS TABLA, 'DETALLE_COLUMNAS' AS section, count(*) AS rows
  FROM (SELECT DISTINCT table_name, column_id FROM dict_columns WHERE owner = 'EMPLEO' AND table_name IN ('OFERENTES', 'VACANTES'))
  GROUP BY table_name
  UNION ALL
  SELECT DISTINCT table_name, 'ANALISIS_TECNICO', 1 FROM dict_columns WHERE owner = 'EMPLEO' AND table_name IN ('OFERENTES', 'VACANTES')
)
