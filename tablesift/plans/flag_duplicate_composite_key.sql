-- Job-offer rows whose whole two-column key is shared with another row.
WITH k AS (SELECT ID_EMPRESA, CONSECUTIVO, count(*) AS n FROM vacantes GROUP BY ID_EMPRESA, CONSECUTIVO HAVING count(*) > 1)
SELECT v.ID_EMPRESA, v.CONSECUTIVO, CAST(k.n AS BIGINT) AS n_rows, 'DUPLICADO_EN_PK_ID_EMPRESA,CONSECUTIVO | ' AS reason
FROM vacantes v JOIN k ON v.ID_EMPRESA IS NOT DISTINCT FROM k.ID_EMPRESA AND v.CONSECUTIVO IS NOT DISTINCT FROM k.CONSECUTIVO
