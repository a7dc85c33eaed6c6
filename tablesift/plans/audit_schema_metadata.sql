-- A fresh metadata-mode audit stores, per source table, the metadata-mode summary.
WITH nulls AS (SELECT 'OFERENTES' AS TABLA, COLUMNA, CAST(n AS BIGINT) AS CANTIDAD_NULOS, (SELECT CAST(count(*) AS BIGINT) FROM oferentes) AS TOTAL_FILAS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM oferentes) ON COLUMNS(*) INTO NAME COLUMNA VALUE n)
UNION ALL
SELECT 'VACANTES', COLUMNA, CAST(n AS BIGINT), (SELECT CAST(count(*) AS BIGINT) FROM vacantes)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM vacantes) ON COLUMNS(*) INTO NAME COLUMNA VALUE n)),
rows_ AS (SELECT DISTINCT TABLA, TOTAL_FILAS FROM nulls),
dic AS (SELECT DISTINCT table_name AS TABLA, column_id, column_name AS COLUMNA, data_type AS TIPO_ORACLE, nullable AS NULLABLE_ORACLE
        FROM dict_columns WHERE owner = 'EMPLEO' AND table_name IN ('OFERENTES', 'VACANTES')),
detail AS (
  SELECT d.TABLA, d.COLUMNA, d.TIPO_ORACLE,
         CASE upper(split_part(TIPO_ORACLE, '(', 1))
  WHEN 'NUMBER' THEN 'NUMERIC' WHEN 'INTEGER' THEN 'BIGINT' WHEN 'FLOAT' THEN 'NUMERIC'
  WHEN 'BINARY_FLOAT' THEN 'NUMERIC' WHEN 'BINARY_DOUBLE' THEN 'NUMERIC' WHEN 'VARCHAR2' THEN 'VARCHAR'
  WHEN 'NVARCHAR2' THEN 'VARCHAR' WHEN 'CHAR' THEN 'CHAR' WHEN 'NCHAR' THEN 'CHAR' WHEN 'CLOB' THEN 'TEXT'
  WHEN 'NCLOB' THEN 'TEXT' WHEN 'LONG' THEN 'TEXT' WHEN 'DATE' THEN 'TIMESTAMP' WHEN 'TIMESTAMP' THEN 'TIMESTAMP'
  WHEN 'BLOB' THEN 'BYTEA' WHEN 'RAW' THEN 'BYTEA' ELSE 'VARCHAR' END AS SUGERENCIA_POSTGRES,
         CASE upper(split_part(TIPO_ORACLE, '(', 1))
  WHEN 'NUMBER' THEN 'NumberLong / Decimal128' WHEN 'INTEGER' THEN 'NumberLong' WHEN 'FLOAT' THEN 'Decimal128'
  WHEN 'BINARY_FLOAT' THEN 'Decimal128' WHEN 'BINARY_DOUBLE' THEN 'Decimal128' WHEN 'VARCHAR2' THEN 'String'
  WHEN 'NVARCHAR2' THEN 'String' WHEN 'CHAR' THEN 'String' WHEN 'NCHAR' THEN 'String' WHEN 'CLOB' THEN 'String'
  WHEN 'NCLOB' THEN 'String' WHEN 'LONG' THEN 'String' WHEN 'DATE' THEN 'ISODate' WHEN 'TIMESTAMP' THEN 'ISODate'
  WHEN 'BLOB' THEN 'BinData' WHEN 'RAW' THEN 'BinData' ELSE 'String' END AS SUGERENCIA_MONGODB,
         d.NULLABLE_ORACLE, n.CANTIDAD_NULOS,
         CASE WHEN coalesce(r.TOTAL_FILAS, 0) > 0 THEN printf('%.2f', n.CANTIDAD_NULOS::DOUBLE / r.TOTAL_FILAS::DOUBLE * 100) || '%' ELSE 'N/A' END AS PORCENTAJE_NULOS,
         CASE WHEN coalesce(r.TOTAL_FILAS, 0) > 0 AND n.CANTIDAD_NULOS = r.TOTAL_FILAS THEN 'MUERTA (BORRAR)' ELSE 'ACTIVA' END AS ESTADO_COLUMNA
  FROM dic d LEFT JOIN rows_ r ON r.TABLA = d.TABLA LEFT JOIN nulls n ON n.TABLA = d.TABLA AND n.COLUMNA = d.COLUMNA
),
c AS (SELECT 'OFERENTES' AS TABLA, count(*) AS n FROM oferentes UNION ALL SELECT 'VACANTES', count(*) FROM vacantes),
per AS (SELECT TABLA, count(*) AS cols, count(*) FILTER (WHERE ESTADO_COLUMNA = 'MUERTA (BORRAR)') AS dead FROM detail GROUP BY TABLA),
st AS (SELECT DISTINCT ON (table_name) table_name, avg_row_len FROM table_stats WHERE owner = 'EMPLEO'),
sens AS (SELECT DISTINCT table_name FROM sensitive_names)
SELECT c.TABLA, CAST(c.n AS BIGINT) AS TOTAL_FILAS_ORACLE,
       CAST(printf('%.2f', coalesce(st.avg_row_len, 0)::DOUBLE * c.n::DOUBLE / 1048576) AS DOUBLE) AS PESO_ESTIMADO_MB,
       CAST(coalesce(per.cols, 0) AS BIGINT) AS COLUMNAS_TOTALES, CAST(coalesce(per.dead, 0) AS BIGINT) AS COLUMNAS_MUERTAS,
       CASE WHEN sens.table_name IS NOT NULL THEN 'SI' ELSE 'NO' END AS SENSIBLE,
       CASE WHEN coalesce(per.cols, 0) > 0 THEN printf('%.2f', (per.cols - per.dead)::DOUBLE / per.cols::DOUBLE * 100) || '%' ELSE '0.00%' END AS INDICE_CALIDAD
FROM c LEFT JOIN per ON per.TABLA = c.TABLA LEFT JOIN st ON st.table_name = c.TABLA LEFT JOIN sens ON sens.table_name = c.TABLA
