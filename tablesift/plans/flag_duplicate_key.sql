-- Job-seeker rows whose key value is shared with another row.
WITH k AS (SELECT ID_OFERENTE, count(*) AS n FROM oferentes GROUP BY ID_OFERENTE HAVING count(*) > 1)
SELECT o.ID_OFERENTE, CAST(k.n AS BIGINT) AS n_rows, 'DUPLICADO_EN_PK_ID_OFERENTE | ' AS reason
FROM oferentes o JOIN k ON o.ID_OFERENTE IS NOT DISTINCT FROM k.ID_OFERENTE
