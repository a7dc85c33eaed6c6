SELECT 'OFERENTES' AS TABLA, ID_OFERENTE, CAST(NULL AS BIGINT) AS ID_EMPRESA, CAST(NULL AS BIGINT) AS CONSECUTIVO, ID_MUNICIPIO
FROM oferentes s WHERE ID_MUNICIPIO IS NOT NULL AND NOT EXISTS (SELECT 1 FROM municipios m WHERE m.ID_MUNICIPIO = s.ID_MUNICIPIO)
UNION ALL
SELECT 'VACANTES', NULL, ID_EMPRESA, CONSECUTIVO, ID_MUNICIPIO
FROM vacantes s WHERE ID_MUNICIPIO IS NOT NULL AND NOT EXISTS (SELECT 1 FROM municipios m WHERE m.ID_MUNICIPIO = s.ID_MUNICIPIO)
