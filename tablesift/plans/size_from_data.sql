-- MiB of each source table's cleansed values.
WITH oc AS (
  SELECT ID_OFERENTE, regexp_replace(TIPO_DOCUMENTO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS TIPO_DOCUMENTO, regexp_replace(NUMERO_DOCUMENTO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS NUMERO_DOCUMENTO, regexp_replace(NOMBRES, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS NOMBRES, regexp_replace(APELLIDOS, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS APELLIDOS,
         regexp_replace(CORREO_ELECTRONICO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS CORREO_ELECTRONICO, regexp_replace(EMAIL_ALTERNO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS EMAIL_ALTERNO, regexp_replace(TELEFONO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS TELEFONO, ID_MUNICIPIO,
         strftime(FECHA_NACIMIENTO, '%Y-%m-%d %H:%M:%S') AS FECHA_NACIMIENTO, strftime(FECHA_REGISTRO, '%Y-%m-%d %H:%M:%S') AS FECHA_REGISTRO, strftime(FECHA_ACTUALIZACION, '%Y-%m-%d %H:%M:%S') AS FECHA_ACTUALIZACION, ASPIRACION_SALARIAL,
         regexp_replace(ACEPTA_TERMINOS, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS ACEPTA_TERMINOS, regexp_replace(ESTADO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS ESTADO, regexp_replace(URL_PERFIL, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS URL_PERFIL, regexp_replace(FAX, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS FAX, CAST(NULL AS BLOB) AS FOTO,
         FOTO IS NOT NULL AS foto_present
  FROM oferentes
),
vc AS (
  SELECT ID_EMPRESA, CONSECUTIVO, regexp_replace(NIT_EMPRESA, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS NIT_EMPRESA, regexp_replace(CARGO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS CARGO, regexp_replace(EMAIL_CONTACTO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS EMAIL_CONTACTO, CORREO_ID, ID_MUNICIPIO,
         SALARIO_OFRECIDO, NUM_PUESTOS, strftime(FECHA_PUBLICACION, '%Y-%m-%d %H:%M:%S') AS FECHA_PUBLICACION, strftime(FECHA_CIERRE, '%Y-%m-%d %H:%M:%S') AS FECHA_CIERRE, regexp_replace(ESTADO_VACANTE, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS ESTADO_VACANTE
  FROM vacantes
)
SELECT 'OFERENTES' AS TABLA, CAST(printf('%.2f', coalesce(sum(24 + coalesce(strlen(TIPO_DOCUMENTO), 0) + coalesce(strlen(NUMERO_DOCUMENTO), 0) + coalesce(strlen(NOMBRES), 0) + coalesce(strlen(APELLIDOS), 0) + coalesce(strlen(CORREO_ELECTRONICO), 0) + coalesce(strlen(EMAIL_ALTERNO), 0) + coalesce(strlen(TELEFONO), 0) + coalesce(strlen(FECHA_NACIMIENTO), 0) + coalesce(strlen(FECHA_REGISTRO), 0) + coalesce(strlen(FECHA_ACTUALIZACION), 0) + coalesce(strlen(ACEPTA_TERMINOS), 0) + coalesce(strlen(ESTADO), 0) + coalesce(strlen(URL_PERFIL), 0) + coalesce(strlen(FAX), 0)), 0)::DOUBLE / 1048576) AS DOUBLE) AS PESO_ESTIMADO_MB FROM oc
UNION ALL
SELECT 'VACANTES', CAST(printf('%.2f', coalesce(sum(48 + coalesce(strlen(NIT_EMPRESA), 0) + coalesce(strlen(CARGO), 0) + coalesce(strlen(EMAIL_CONTACTO), 0) + coalesce(strlen(FECHA_PUBLICACION), 0) + coalesce(strlen(FECHA_CIERRE), 0) + coalesce(strlen(ESTADO_VACANTE), 0)), 0)::DOUBLE / 1048576) AS DOUBLE) FROM vc
