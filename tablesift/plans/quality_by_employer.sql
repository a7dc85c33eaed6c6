-- Clean-row share of job-offer rows per employer.
WITH c AS (
  SELECT ID_EMPRESA, CONSECUTIVO, regexp_replace(NIT_EMPRESA, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS NIT_EMPRESA, regexp_replace(CARGO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS CARGO, regexp_replace(EMAIL_CONTACTO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS EMAIL_CONTACTO, CORREO_ID, ID_MUNICIPIO,
         SALARIO_OFRECIDO, NUM_PUESTOS, strftime(FECHA_PUBLICACION, '%Y-%m-%d %H:%M:%S') AS FECHA_PUBLICACION, strftime(FECHA_CIERRE, '%Y-%m-%d %H:%M:%S') AS FECHA_CIERRE, regexp_replace(ESTADO_VACANTE, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS ESTADO_VACANTE
  FROM vacantes
),
k AS (SELECT ID_EMPRESA, CONSECUTIVO, count(*) AS n FROM vacantes GROUP BY ID_EMPRESA, CONSECUTIVO HAVING count(*) > 1),
r AS (
  SELECT c.*, concat(
    CASE WHEN k.n IS NOT NULL THEN 'DUPLICADO_EN_PK_ID_EMPRESA,CONSECUTIVO | ' ELSE '' END,
    CASE WHEN c.CARGO IS NULL THEN 'NULO_EN_CAMPO_OBLIGATORIO_CARGO | ' ELSE '' END,
    CASE WHEN contains(c.NIT_EMPRESA, '?') THEN 'CARACTER_CORRUPTO_EN_NIT_EMPRESA | ' ELSE '' END,
    CASE WHEN contains(c.CARGO, '?') THEN 'CARACTER_CORRUPTO_EN_CARGO | ' ELSE '' END,
    CASE WHEN contains(c.EMAIL_CONTACTO, '?') THEN 'CARACTER_CORRUPTO_EN_EMAIL_CONTACTO | ' ELSE '' END,
    CASE WHEN contains(c.FECHA_PUBLICACION, '?') THEN 'CARACTER_CORRUPTO_EN_FECHA_PUBLICACION | ' ELSE '' END,
    CASE WHEN contains(c.FECHA_CIERRE, '?') THEN 'CARACTER_CORRUPTO_EN_FECHA_CIERRE | ' ELSE '' END,
    CASE WHEN contains(c.ESTADO_VACANTE, '?') THEN 'CARACTER_CORRUPTO_EN_ESTADO_VACANTE | ' ELSE '' END,
    CASE WHEN (c.EMAIL_CONTACTO IS NOT NULL AND NOT regexp_full_match(CAST(c.EMAIL_CONTACTO AS VARCHAR), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?')) THEN 'FORMATO_EMAIL_INVALIDO_EN_EMAIL_CONTACTO | ' ELSE '' END,
    CASE WHEN (c.CORREO_ID IS NOT NULL AND NOT regexp_full_match(CAST(c.CORREO_ID AS VARCHAR), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?')) THEN 'FORMATO_EMAIL_INVALIDO_EN_CORREO_ID | ' ELSE '' END) AS REJECTION_REASON
  FROM c LEFT JOIN k ON c.ID_EMPRESA IS NOT DISTINCT FROM k.ID_EMPRESA AND c.CONSECUTIVO IS NOT DISTINCT FROM k.CONSECUTIVO
)
SELECT ID_EMPRESA, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE REJECTION_REASON <> '') AS BIGINT) AS dirty_rows,
       printf('%.2f', (count(*) - count(*) FILTER (WHERE REJECTION_REASON <> ''))::DOUBLE / count(*)::DOUBLE * 100) || '%' AS INDICE_CALIDAD
FROM r GROUP BY ID_EMPRESA
