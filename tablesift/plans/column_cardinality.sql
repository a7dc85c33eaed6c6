-- Exact distinct and non-null values per column of each source table.
WITH d AS (
  SELECT 'OFERENTES' AS TABLA, COLUMNA, n FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) AS '\0' FROM oferentes) ON COLUMNS(*) INTO NAME COLUMNA VALUE n)
  UNION ALL
  SELECT 'VACANTES', COLUMNA, n FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) AS '\0' FROM vacantes) ON COLUMNS(*) INTO NAME COLUMNA VALUE n)
), v AS (
  SELECT 'OFERENTES' AS TABLA, COLUMNA, n FROM (UNPIVOT (SELECT count(COLUMNS(*)) AS '\0' FROM oferentes) ON COLUMNS(*) INTO NAME COLUMNA VALUE n)
  UNION ALL
  SELECT 'VACANTES', COLUMNA, n FROM (UNPIVOT (SELECT count(COLUMNS(*)) AS '\0' FROM vacantes) ON COLUMNS(*) INTO NAME COLUMNA VALUE n)
)
SELECT d.TABLA, d.COLUMNA, CAST(d.n AS BIGINT) AS distinct_values, CAST(v.n AS BIGINT) AS non_null
FROM d JOIN v ON d.TABLA = v.TABLA AND d.COLUMNA = v.COLUMNA
