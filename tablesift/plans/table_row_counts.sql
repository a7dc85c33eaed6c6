-- Exact row count of each source table.
SELECT 'OFERENTES' AS TABLA, CAST(count(*) AS BIGINT) AS registros FROM oferentes
UNION ALL SELECT 'VACANTES', CAST(count(*) AS BIGINT) FROM vacantes
