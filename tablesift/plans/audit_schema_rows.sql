-- A fresh row-mode audit stores, per source table, the row-mode summary.
SELECT * FROM (WITH c AS (
  SELECT ID_OFERENTE, regexp_replace(TIPO_DOCUMENTO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS TIPO_DOCUMENTO, regexp_replace(NUMERO_DOCUMENTO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS NUMERO_DOCUMENTO, regexp_replace(NOMBRES, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS NOMBRES, regexp_replace(APELLIDOS, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS APELLIDOS,
         regexp_replace(CORREO_ELECTRONICO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS CORREO_ELECTRONICO, regexp_replace(EMAIL_ALTERNO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS EMAIL_ALTERNO, regexp_replace(TELEFONO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS TELEFONO, ID_MUNICIPIO,
         strftime(FECHA_NACIMIENTO, '%Y-%m-%d %H:%M:%S') AS FECHA_NACIMIENTO, strftime(FECHA_REGISTRO, '%Y-%m-%d %H:%M:%S') AS FECHA_REGISTRO, strftime(FECHA_ACTUALIZACION, '%Y-%m-%d %H:%M:%S') AS FECHA_ACTUALIZACION, ASPIRACION_SALARIAL,
         regexp_replace(ACEPTA_TERMINOS, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS ACEPTA_TERMINOS, regexp_replace(ESTADO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS ESTADO, regexp_replace(URL_PERFIL, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS URL_PERFIL, regexp_replace(FAX, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS FAX, CAST(NULL AS BLOB) AS FOTO,
         FOTO IS NOT NULL AS foto_present
  FROM oferentes
),
k AS (SELECT ID_OFERENTE, count(*) AS n FROM oferentes GROUP BY ID_OFERENTE HAVING count(*) > 1),
r AS (
  SELECT c.*, concat(
    CASE WHEN k.n IS NOT NULL THEN 'DUPLICADO_EN_PK_ID_OFERENTE | ' ELSE '' END,
    CASE WHEN c.NOMBRES IS NULL THEN 'NULO_EN_CAMPO_OBLIGATORIO_NOMBRES | ' ELSE '' END,
    CASE WHEN c.NUMERO_DOCUMENTO IS NULL THEN 'NULO_EN_CAMPO_OBLIGATORIO_NUMERO_DOCUMENTO | ' ELSE '' END,
    CASE WHEN contains(c.TIPO_DOCUMENTO, '?') THEN 'CARACTER_CORRUPTO_EN_TIPO_DOCUMENTO | ' ELSE '' END,
    CASE WHEN contains(c.NUMERO_DOCUMENTO, '?') THEN 'CARACTER_CORRUPTO_EN_NUMERO_DOCUMENTO | ' ELSE '' END,
    CASE WHEN contains(c.NOMBRES, '?') THEN 'CARACTER_CORRUPTO_EN_NOMBRES | ' ELSE '' END,
    CASE WHEN contains(c.APELLIDOS, '?') THEN 'CARACTER_CORRUPTO_EN_APELLIDOS | ' ELSE '' END,
    CASE WHEN contains(c.CORREO_ELECTRONICO, '?') THEN 'CARACTER_CORRUPTO_EN_CORREO_ELECTRONICO | ' ELSE '' END,
    CASE WHEN contains(c.EMAIL_ALTERNO, '?') THEN 'CARACTER_CORRUPTO_EN_EMAIL_ALTERNO | ' ELSE '' END,
    CASE WHEN contains(c.TELEFONO, '?') THEN 'CARACTER_CORRUPTO_EN_TELEFONO | ' ELSE '' END,
    CASE WHEN contains(c.FECHA_NACIMIENTO, '?') THEN 'CARACTER_CORRUPTO_EN_FECHA_NACIMIENTO | ' ELSE '' END,
    CASE WHEN contains(c.FECHA_REGISTRO, '?') THEN 'CARACTER_CORRUPTO_EN_FECHA_REGISTRO | ' ELSE '' END,
    CASE WHEN contains(c.FECHA_ACTUALIZACION, '?') THEN 'CARACTER_CORRUPTO_EN_FECHA_ACTUALIZACION | ' ELSE '' END,
    CASE WHEN contains(c.ACEPTA_TERMINOS, '?') THEN 'CARACTER_CORRUPTO_EN_ACEPTA_TERMINOS | ' ELSE '' END,
    CASE WHEN contains(c.ESTADO, '?') THEN 'CARACTER_CORRUPTO_EN_ESTADO | ' ELSE '' END,
    CASE WHEN contains(c.URL_PERFIL, '?') THEN 'CARACTER_CORRUPTO_EN_URL_PERFIL | ' ELSE '' END,
    CASE WHEN contains(c.FAX, '?') THEN 'CARACTER_CORRUPTO_EN_FAX | ' ELSE '' END,
    CASE WHEN (c.CORREO_ELECTRONICO IS NOT NULL AND NOT regexp_full_match(CAST(c.CORREO_ELECTRONICO AS VARCHAR), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?')) THEN 'FORMATO_EMAIL_INVALIDO_EN_CORREO_ELECTRONICO | ' ELSE '' END,
    CASE WHEN (c.EMAIL_ALTERNO IS NOT NULL AND NOT regexp_full_match(CAST(c.EMAIL_ALTERNO AS VARCHAR), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?')) THEN 'FORMATO_EMAIL_INVALIDO_EN_EMAIL_ALTERNO | ' ELSE '' END) AS REJECTION_REASON
  FROM c LEFT JOIN k ON c.ID_OFERENTE IS NOT DISTINCT FROM k.ID_OFERENTE
)
SELECT 'OFERENTES' AS TABLA, CAST(count(*) AS BIGINT) AS TOTAL_FILAS_ORACLE,
       CAST(printf('%.2f', coalesce(sum(24 + coalesce(strlen(TIPO_DOCUMENTO), 0) + coalesce(strlen(NUMERO_DOCUMENTO), 0) + coalesce(strlen(NOMBRES), 0) + coalesce(strlen(APELLIDOS), 0) + coalesce(strlen(CORREO_ELECTRONICO), 0) + coalesce(strlen(EMAIL_ALTERNO), 0) + coalesce(strlen(TELEFONO), 0) + coalesce(strlen(FECHA_NACIMIENTO), 0) + coalesce(strlen(FECHA_REGISTRO), 0) + coalesce(strlen(FECHA_ACTUALIZACION), 0) + coalesce(strlen(ACEPTA_TERMINOS), 0) + coalesce(strlen(ESTADO), 0) + coalesce(strlen(URL_PERFIL), 0) + coalesce(strlen(FAX), 0)), 0)::DOUBLE / 1048576) AS DOUBLE) AS PESO_ESTIMADO_MB,
       CAST(count(*) FILTER (WHERE REJECTION_REASON = '') AS BIGINT) AS FILAS_LIMPIAS,
       CAST(count(*) FILTER (WHERE REJECTION_REASON <> '') AS BIGINT) AS FILAS_CON_ERROR,
       CAST(18 AS BIGINT) AS COLUMNAS_TOTALES,
       CAST(CASE WHEN count(*) FILTER (WHERE ID_OFERENTE IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE TIPO_DOCUMENTO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE NUMERO_DOCUMENTO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE NOMBRES IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE APELLIDOS IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE CORREO_ELECTRONICO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE EMAIL_ALTERNO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE TELEFONO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE ID_MUNICIPIO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE FECHA_NACIMIENTO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE FECHA_REGISTRO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE FECHA_ACTUALIZACION IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE ASPIRACION_SALARIAL IS NULL OR isnan(ASPIRACION_SALARIAL)) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE ACEPTA_TERMINOS IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE ESTADO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE URL_PERFIL IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE FAX IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE NOT foto_present) = count(*) THEN 1 ELSE 0 END AS BIGINT) AS COLUMNAS_MUERTAS,
       CASE WHEN EXISTS (SELECT 1 FROM sensitive_names WHERE table_name = 'OFERENTES') THEN 'SI' ELSE 'NO' END AS SENSIBLE,
       printf('%.2f', (count(*) FILTER (WHERE REJECTION_REASON = ''))::DOUBLE / count(*)::DOUBLE * 100) || '%' AS INDICE_CALIDAD
FROM r)
UNION ALL
SELECT * FROM (WITH c AS (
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
SELECT 'VACANTES' AS TABLA, CAST(count(*) AS BIGINT) AS TOTAL_FILAS_ORACLE,
       CAST(printf('%.2f', coalesce(sum(48 + coalesce(strlen(NIT_EMPRESA), 0) + coalesce(strlen(CARGO), 0) + coalesce(strlen(EMAIL_CONTACTO), 0) + coalesce(strlen(FECHA_PUBLICACION), 0) + coalesce(strlen(FECHA_CIERRE), 0) + coalesce(strlen(ESTADO_VACANTE), 0)), 0)::DOUBLE / 1048576) AS DOUBLE) AS PESO_ESTIMADO_MB,
       CAST(count(*) FILTER (WHERE REJECTION_REASON = '') AS BIGINT) AS FILAS_LIMPIAS,
       CAST(count(*) FILTER (WHERE REJECTION_REASON <> '') AS BIGINT) AS FILAS_CON_ERROR,
       CAST(12 AS BIGINT) AS COLUMNAS_TOTALES,
       CAST(CASE WHEN count(*) FILTER (WHERE ID_EMPRESA IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE CONSECUTIVO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE NIT_EMPRESA IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE CARGO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE EMAIL_CONTACTO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE CORREO_ID IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE ID_MUNICIPIO IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE SALARIO_OFRECIDO IS NULL OR isnan(SALARIO_OFRECIDO)) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE NUM_PUESTOS IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE FECHA_PUBLICACION IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE FECHA_CIERRE IS NULL) = count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE ESTADO_VACANTE IS NULL) = count(*) THEN 1 ELSE 0 END AS BIGINT) AS COLUMNAS_MUERTAS,
       CASE WHEN EXISTS (SELECT 1 FROM sensitive_names WHERE table_name = 'VACANTES') THEN 'SI' ELSE 'NO' END AS SENSIBLE,
       printf('%.2f', (count(*) FILTER (WHERE REJECTION_REASON = ''))::DOUBLE / count(*)::DOUBLE * 100) || '%' AS INDICE_CALIDAD
FROM r)
