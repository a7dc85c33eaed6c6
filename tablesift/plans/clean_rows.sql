-- Cleansed job-seeker rows that break no rule.
WITH c AS (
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
SELECT ID_OFERENTE, TIPO_DOCUMENTO, NUMERO_DOCUMENTO, NOMBRES, APELLIDOS, CORREO_ELECTRONICO, EMAIL_ALTERNO, TELEFONO, ID_MUNICIPIO, FECHA_NACIMIENTO, FECHA_REGISTRO, FECHA_ACTUALIZACION, ASPIRACION_SALARIAL, ACEPTA_TERMINOS, ESTADO, URL_PERFIL, FAX, FOTO FROM r WHERE REJECTION_REASON = ''
