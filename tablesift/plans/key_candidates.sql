-- Columns of each source table with a value in every row and no value twice.
WITH d AS (
  SELECT 'OFERENTES' AS TABLA, COLUMNA, n FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) AS '\0' FROM oferentes) ON COLUMNS(*) INTO NAME COLUMNA VALUE n)
  UNION ALL
  SELECT 'VACANTES', COLUMNA, n FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) AS '\0' FROM vacantes) ON COLUMNS(*) INTO NAME COLUMNA VALUE n)
), v AS (
  SELECT 'OFERENTES' AS TABLA, COLUMNA, n FROM (UNPIVOT (SELECT count(COLUMNS(*)) AS '\0' FROM oferentes) ON COLUMNS(*) INTO NAME COLUMNA VALUE n)
  UNION ALL
  SELECT 'VACANTES', COLUMNA, n FROM (UNPIVOT (SELECT count(COLUMNS(*)) AS '\0' FROM vacantes) ON COLUMNS(*) INTO NAME COLUMNA VALUE n)
), r AS (
  SELECT 'OFERENTES' AS TABLA, count(*) AS registros FROM oferentes UNION ALL SELECT 'VACANTES', count(*) FROM vacantes
)
SELECT d.TABLA, d.COLUMNA, CAST(r.registros AS BIGINT) AS registros
FROM d JOIN v ON d.TABLA = v.TABLA AND d.COLUMNA = v.COLUMNA JOIN r ON r.TABLA = d.TABLA
WHERE r.registros > 0 AND v.n = r.registros AND d.n = r.registros
