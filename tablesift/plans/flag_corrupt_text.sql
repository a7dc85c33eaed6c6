-- One finding per cleansed job-seeker text value holding a question mark.
WITH c AS (
  SELECT ID_OFERENTE, regexp_replace(TIPO_DOCUMENTO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS TIPO_DOCUMENTO, regexp_replace(NUMERO_DOCUMENTO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS NUMERO_DOCUMENTO, regexp_replace(NOMBRES, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS NOMBRES, regexp_replace(APELLIDOS, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS APELLIDOS,
         regexp_replace(CORREO_ELECTRONICO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS CORREO_ELECTRONICO, regexp_replace(EMAIL_ALTERNO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS EMAIL_ALTERNO, regexp_replace(TELEFONO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS TELEFONO, ID_MUNICIPIO,
         strftime(FECHA_NACIMIENTO, '%Y-%m-%d %H:%M:%S') AS FECHA_NACIMIENTO, strftime(FECHA_REGISTRO, '%Y-%m-%d %H:%M:%S') AS FECHA_REGISTRO, strftime(FECHA_ACTUALIZACION, '%Y-%m-%d %H:%M:%S') AS FECHA_ACTUALIZACION, ASPIRACION_SALARIAL,
         regexp_replace(ACEPTA_TERMINOS, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS ACEPTA_TERMINOS, regexp_replace(ESTADO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS ESTADO, regexp_replace(URL_PERFIL, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS URL_PERFIL, regexp_replace(FAX, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS FAX, CAST(NULL AS BLOB) AS FOTO,
         FOTO IS NOT NULL AS foto_present
  FROM oferentes
)
SELECT ID_OFERENTE, 'TIPO_DOCUMENTO' AS COLUMNA, TIPO_DOCUMENTO AS value, 'CARACTER_CORRUPTO_EN_TIPO_DOCUMENTO | ' AS reason FROM c WHERE contains(TIPO_DOCUMENTO, '?')
UNION ALL
SELECT ID_OFERENTE, 'NUMERO_DOCUMENTO' AS COLUMNA, NUMERO_DOCUMENTO AS value, 'CARACTER_CORRUPTO_EN_NUMERO_DOCUMENTO | ' AS reason FROM c WHERE contains(NUMERO_DOCUMENTO, '?')
UNION ALL
SELECT ID_OFERENTE, 'NOMBRES' AS COLUMNA, NOMBRES AS value, 'CARACTER_CORRUPTO_EN_NOMBRES | ' AS reason FROM c WHERE contains(NOMBRES, '?')
UNION ALL
SELECT ID_OFERENTE, 'APELLIDOS' AS COLUMNA, APELLIDOS AS value, 'CARACTER_CORRUPTO_EN_APELLIDOS | ' AS reason FROM c WHERE contains(APELLIDOS, '?')
UNION ALL
SELECT ID_OFERENTE, 'CORREO_ELECTRONICO' AS COLUMNA, CORREO_ELECTRONICO AS value, 'CARACTER_CORRUPTO_EN_CORREO_ELECTRONICO | ' AS reason FROM c WHERE contains(CORREO_ELECTRONICO, '?')
UNION ALL
SELECT ID_OFERENTE, 'EMAIL_ALTERNO' AS COLUMNA, EMAIL_ALTERNO AS value, 'CARACTER_CORRUPTO_EN_EMAIL_ALTERNO | ' AS reason FROM c WHERE contains(EMAIL_ALTERNO, '?')
UNION ALL
SELECT ID_OFERENTE, 'TELEFONO' AS COLUMNA, TELEFONO AS value, 'CARACTER_CORRUPTO_EN_TELEFONO | ' AS reason FROM c WHERE contains(TELEFONO, '?')
UNION ALL
SELECT ID_OFERENTE, 'FECHA_NACIMIENTO' AS COLUMNA, FECHA_NACIMIENTO AS value, 'CARACTER_CORRUPTO_EN_FECHA_NACIMIENTO | ' AS reason FROM c WHERE contains(FECHA_NACIMIENTO, '?')
UNION ALL
SELECT ID_OFERENTE, 'FECHA_REGISTRO' AS COLUMNA, FECHA_REGISTRO AS value, 'CARACTER_CORRUPTO_EN_FECHA_REGISTRO | ' AS reason FROM c WHERE contains(FECHA_REGISTRO, '?')
UNION ALL
SELECT ID_OFERENTE, 'FECHA_ACTUALIZACION' AS COLUMNA, FECHA_ACTUALIZACION AS value, 'CARACTER_CORRUPTO_EN_FECHA_ACTUALIZACION | ' AS reason FROM c WHERE contains(FECHA_ACTUALIZACION, '?')
UNION ALL
SELECT ID_OFERENTE, 'ACEPTA_TERMINOS' AS COLUMNA, ACEPTA_TERMINOS AS value, 'CARACTER_CORRUPTO_EN_ACEPTA_TERMINOS | ' AS reason FROM c WHERE contains(ACEPTA_TERMINOS, '?')
UNION ALL
SELECT ID_OFERENTE, 'ESTADO' AS COLUMNA, ESTADO AS value, 'CARACTER_CORRUPTO_EN_ESTADO | ' AS reason FROM c WHERE contains(ESTADO, '?')
UNION ALL
SELECT ID_OFERENTE, 'URL_PERFIL' AS COLUMNA, URL_PERFIL AS value, 'CARACTER_CORRUPTO_EN_URL_PERFIL | ' AS reason FROM c WHERE contains(URL_PERFIL, '?')
UNION ALL
SELECT ID_OFERENTE, 'FAX' AS COLUMNA, FAX AS value, 'CARACTER_CORRUPTO_EN_FAX | ' AS reason FROM c WHERE contains(FAX, '?')
