-- True-null count of every column of each source table.
SELECT 'OFERENTES' AS TABLA, COLUMNA, CAST(n AS BIGINT) AS CANTIDAD_NULOS, (SELECT CAST(count(*) AS BIGINT) FROM oferentes) AS TOTAL_FILAS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM oferentes) ON COLUMNS(*) INTO NAME COLUMNA VALUE n)
UNION ALL
SELECT 'VACANTES', COLUMNA, CAST(n AS BIGINT), (SELECT CAST(count(*) AS BIGINT) FROM vacantes)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM vacantes) ON COLUMNS(*) INTO NAME COLUMNA VALUE n)
