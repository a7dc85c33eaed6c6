-- Row-mode column detail of each cleansed source table.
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
),
mo AS (SELECT count(*) AS rows_, count(*) FILTER (WHERE ID_OFERENTE IS NULL) AS n_ID_OFERENTE, count(*) FILTER (WHERE TIPO_DOCUMENTO IS NULL) AS n_TIPO_DOCUMENTO, count(*) FILTER (WHERE NUMERO_DOCUMENTO IS NULL) AS n_NUMERO_DOCUMENTO, count(*) FILTER (WHERE NOMBRES IS NULL) AS n_NOMBRES, count(*) FILTER (WHERE APELLIDOS IS NULL) AS n_APELLIDOS, count(*) FILTER (WHERE CORREO_ELECTRONICO IS NULL) AS n_CORREO_ELECTRONICO, count(*) FILTER (WHERE EMAIL_ALTERNO IS NULL) AS n_EMAIL_ALTERNO, count(*) FILTER (WHERE TELEFONO IS NULL) AS n_TELEFONO, count(*) FILTER (WHERE ID_MUNICIPIO IS NULL) AS n_ID_MUNICIPIO, count(*) FILTER (WHERE FECHA_NACIMIENTO IS NULL) AS n_FECHA_NACIMIENTO, count(*) FILTER (WHERE FECHA_REGISTRO IS NULL) AS n_FECHA_REGISTRO, count(*) FILTER (WHERE FECHA_ACTUALIZACION IS NULL) AS n_FECHA_ACTUALIZACION, count(*) FILTER (WHERE ASPIRACION_SALARIAL IS NULL OR isnan(ASPIRACION_SALARIAL)) AS n_ASPIRACION_SALARIAL, count(*) FILTER (WHERE ACEPTA_TERMINOS IS NULL) AS n_ACEPTA_TERMINOS, count(*) FILTER (WHERE ESTADO IS NULL) AS n_ESTADO, count(*) FILTER (WHERE URL_PERFIL IS NULL) AS n_URL_PERFIL, count(*) FILTER (WHERE FAX IS NULL) AS n_FAX, count(*) FILTER (WHERE NOT foto_present) AS n_FOTO FROM oc),
mv AS (SELECT count(*) AS rows_, count(*) FILTER (WHERE ID_EMPRESA IS NULL) AS n_ID_EMPRESA, count(*) FILTER (WHERE CONSECUTIVO IS NULL) AS n_CONSECUTIVO, count(*) FILTER (WHERE NIT_EMPRESA IS NULL) AS n_NIT_EMPRESA, count(*) FILTER (WHERE CARGO IS NULL) AS n_CARGO, count(*) FILTER (WHERE EMAIL_CONTACTO IS NULL) AS n_EMAIL_CONTACTO, count(*) FILTER (WHERE CORREO_ID IS NULL) AS n_CORREO_ID, count(*) FILTER (WHERE ID_MUNICIPIO IS NULL) AS n_ID_MUNICIPIO, count(*) FILTER (WHERE SALARIO_OFRECIDO IS NULL OR isnan(SALARIO_OFRECIDO)) AS n_SALARIO_OFRECIDO, count(*) FILTER (WHERE NUM_PUESTOS IS NULL) AS n_NUM_PUESTOS, count(*) FILTER (WHERE FECHA_PUBLICACION IS NULL) AS n_FECHA_PUBLICACION, count(*) FILTER (WHERE FECHA_CIERRE IS NULL) AS n_FECHA_CIERRE, count(*) FILTER (WHERE ESTADO_VACANTE IS NULL) AS n_ESTADO_VACANTE FROM vc),
u AS (SELECT 'OFERENTES' AS TABLA, 0 AS pos, 'ID_OFERENTE' AS COLUMNA, 'int' AS kind, n_ID_OFERENTE AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 1 AS pos, 'TIPO_DOCUMENTO' AS COLUMNA, 'str' AS kind, n_TIPO_DOCUMENTO AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 2 AS pos, 'NUMERO_DOCUMENTO' AS COLUMNA, 'str' AS kind, n_NUMERO_DOCUMENTO AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 3 AS pos, 'NOMBRES' AS COLUMNA, 'str' AS kind, n_NOMBRES AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 4 AS pos, 'APELLIDOS' AS COLUMNA, 'str' AS kind, n_APELLIDOS AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 5 AS pos, 'CORREO_ELECTRONICO' AS COLUMNA, 'str' AS kind, n_CORREO_ELECTRONICO AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 6 AS pos, 'EMAIL_ALTERNO' AS COLUMNA, 'str' AS kind, n_EMAIL_ALTERNO AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 7 AS pos, 'TELEFONO' AS COLUMNA, 'str' AS kind, n_TELEFONO AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 8 AS pos, 'ID_MUNICIPIO' AS COLUMNA, 'int' AS kind, n_ID_MUNICIPIO AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 9 AS pos, 'FECHA_NACIMIENTO' AS COLUMNA, 'str' AS kind, n_FECHA_NACIMIENTO AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 10 AS pos, 'FECHA_REGISTRO' AS COLUMNA, 'str' AS kind, n_FECHA_REGISTRO AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 11 AS pos, 'FECHA_ACTUALIZACION' AS COLUMNA, 'str' AS kind, n_FECHA_ACTUALIZACION AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 12 AS pos, 'ASPIRACION_SALARIAL' AS COLUMNA, 'dbl' AS kind, n_ASPIRACION_SALARIAL AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 13 AS pos, 'ACEPTA_TERMINOS' AS COLUMNA, 'str' AS kind, n_ACEPTA_TERMINOS AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 14 AS pos, 'ESTADO' AS COLUMNA, 'str' AS kind, n_ESTADO AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 15 AS pos, 'URL_PERFIL' AS COLUMNA, 'str' AS kind, n_URL_PERFIL AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 16 AS pos, 'FAX' AS COLUMNA, 'str' AS kind, n_FAX AS n, rows_ FROM mo
  UNION ALL SELECT 'OFERENTES' AS TABLA, 17 AS pos, 'FOTO' AS COLUMNA, 'bin' AS kind, n_FOTO AS n, rows_ FROM mo
  UNION ALL SELECT 'VACANTES' AS TABLA, 0 AS pos, 'ID_EMPRESA' AS COLUMNA, 'int' AS kind, n_ID_EMPRESA AS n, rows_ FROM mv
  UNION ALL SELECT 'VACANTES' AS TABLA, 1 AS pos, 'CONSECUTIVO' AS COLUMNA, 'int' AS kind, n_CONSECUTIVO AS n, rows_ FROM mv
  UNION ALL SELECT 'VACANTES' AS TABLA, 2 AS pos, 'NIT_EMPRESA' AS COLUMNA, 'str' AS kind, n_NIT_EMPRESA AS n, rows_ FROM mv
  UNION ALL SELECT 'VACANTES' AS TABLA, 3 AS pos, 'CARGO' AS COLUMNA, 'str' AS kind, n_CARGO AS n, rows_ FROM mv
  UNION ALL SELECT 'VACANTES' AS TABLA, 4 AS pos, 'EMAIL_CONTACTO' AS COLUMNA, 'str' AS kind, n_EMAIL_CONTACTO AS n, rows_ FROM mv
  UNION ALL SELECT 'VACANTES' AS TABLA, 5 AS pos, 'CORREO_ID' AS COLUMNA, 'int' AS kind, n_CORREO_ID AS n, rows_ FROM mv
  UNION ALL SELECT 'VACANTES' AS TABLA, 6 AS pos, 'ID_MUNICIPIO' AS COLUMNA, 'int' AS kind, n_ID_MUNICIPIO AS n, rows_ FROM mv
  UNION ALL SELECT 'VACANTES' AS TABLA, 7 AS pos, 'SALARIO_OFRECIDO' AS COLUMNA, 'dbl' AS kind, n_SALARIO_OFRECIDO AS n, rows_ FROM mv
  UNION ALL SELECT 'VACANTES' AS TABLA, 8 AS pos, 'NUM_PUESTOS' AS COLUMNA, 'int' AS kind, n_NUM_PUESTOS AS n, rows_ FROM mv
  UNION ALL SELECT 'VACANTES' AS TABLA, 9 AS pos, 'FECHA_PUBLICACION' AS COLUMNA, 'str' AS kind, n_FECHA_PUBLICACION AS n, rows_ FROM mv
  UNION ALL SELECT 'VACANTES' AS TABLA, 10 AS pos, 'FECHA_CIERRE' AS COLUMNA, 'str' AS kind, n_FECHA_CIERRE AS n, rows_ FROM mv
  UNION ALL SELECT 'VACANTES' AS TABLA, 11 AS pos, 'ESTADO_VACANTE' AS COLUMNA, 'str' AS kind, n_ESTADO_VACANTE AS n, rows_ FROM mv),
t AS (SELECT TABLA, COLUMNA, n, rows_,
        CASE WHEN n = rows_ THEN 'object'
             WHEN kind = 'int' THEN CASE WHEN n = 0 THEN 'int64' ELSE 'float64' END
             WHEN kind = 'dbl' THEN 'float64' ELSE 'object' END AS TIPO_ORACLE_PANDAS
      FROM u)
SELECT TABLA, COLUMNA, TIPO_ORACLE_PANDAS, CASE WHEN contains(TIPO_ORACLE_PANDAS, 'int') THEN 'BIGINT' WHEN contains(TIPO_ORACLE_PANDAS, 'float') THEN 'NUMERIC'
            WHEN contains(TIPO_ORACLE_PANDAS, 'datetime') OR contains(TIPO_ORACLE_PANDAS, 'timestamp') THEN 'TIMESTAMP'
            WHEN contains(TIPO_ORACLE_PANDAS, 'object') THEN 'TEXT / VARCHAR' ELSE 'VARCHAR' END AS SUGERENCIA_POSTGRES, CASE WHEN contains(TIPO_ORACLE_PANDAS, 'int') THEN 'INT8 / NumberLong' WHEN contains(TIPO_ORACLE_PANDAS, 'float') THEN 'DOUBLE / Decimal128'
            WHEN contains(TIPO_ORACLE_PANDAS, 'datetime') OR contains(TIPO_ORACLE_PANDAS, 'timestamp') THEN 'DATE / ISODate'
            WHEN contains(TIPO_ORACLE_PANDAS, 'object') THEN 'STRING / Object' ELSE 'MIXED / String' END AS SUGERENCIA_MONGODB,
       CAST(n AS BIGINT) AS CANTIDAD_NULOS, printf('%.2f', n::DOUBLE / rows_::DOUBLE * 100) || '%' AS PORCENTAJE_NULOS,
       CASE WHEN n = rows_ THEN 'MUERTA (BORRAR)' ELSE 'ACTIVA' END AS ESTADO_COLUMNA
FROM t
