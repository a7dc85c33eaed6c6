-- Exact counts of the source tables against their stored statistics.
WITH c AS (
  SELECT 'OFERENTES' AS TABLA, CAST(count(*) AS BIGINT) AS registros FROM oferentes
  UNION ALL SELECT 'VACANTES', CAST(count(*) AS BIGINT) FROM vacantes
), st AS (SELECT DISTINCT ON (table_name) table_name, num_rows, last_analyzed FROM table_stats WHERE owner = 'EMPLEO')
SELECT c.TABLA, c.registros, st.num_rows, st.last_analyzed, c.registros - st.num_rows AS diff
FROM c LEFT JOIN st ON st.table_name = c.TABLA
