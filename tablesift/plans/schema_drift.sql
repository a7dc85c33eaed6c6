-- Declared columns against the columns present in each source table.
WITH declared AS (
  SELECT table_name AS TABLA, column_name AS COLUMNA, CAST(min(column_id) AS INTEGER) AS column_id
  FROM dict_columns WHERE owner = 'EMPLEO' AND table_name IN ('OFERENTES', 'VACANTES') GROUP BY 1, 2
), present AS (
  SELECT 'OFERENTES' AS TABLA, column_name AS COLUMNA FROM (DESCRIBE oferentes)
  UNION ALL SELECT 'VACANTES', column_name FROM (DESCRIBE vacantes)
)
SELECT coalesce(d.TABLA, p.TABLA) AS TABLA, coalesce(d.COLUMNA, p.COLUMNA) AS COLUMNA,
       d.COLUMNA IS NOT NULL AS in_dictionary, p.COLUMNA IS NOT NULL AS in_data, d.column_id
FROM declared d FULL OUTER JOIN present p ON d.TABLA = p.TABLA AND d.COLUMNA = p.COLUMNA
