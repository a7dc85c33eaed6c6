-- Length profile of every text column of each source table.
WITH o0 AS (SELECT TIPO_DOCUMENTO, NUMERO_DOCUMENTO, NOMBRES, APELLIDOS, CORREO_ELECTRONICO, EMAIL_ALTERNO, TELEFONO,
                   ACEPTA_TERMINOS, ESTADO, URL_PERFIL, FAX, OBSERVACIONES, HOJA_VIDA_XML FROM oferentes),
     a0 AS (SELECT NIT_EMPRESA, CARGO, EMAIL_CONTACTO, ESTADO_VACANTE, PERFILES_REQUERIDOS, DESCRIPCION_CARGO FROM vacantes),
     o AS (FROM o0 UNPIVOT INCLUDE NULLS (v FOR COLUMNA IN (COLUMNS(*)))),
     a AS (FROM a0 UNPIVOT INCLUDE NULLS (v FOR COLUMNA IN (COLUMNS(*)))),
     u AS (SELECT 'OFERENTES' AS TABLA, COLUMNA, v FROM o UNION ALL SELECT 'VACANTES', COLUMNA, v FROM a)
SELECT TABLA, COLUMNA, CAST(min(length(v)) AS BIGINT) AS min_len, CAST(max(length(v)) AS BIGINT) AS max_len,
       avg(length(v)) AS avg_len, CAST(max(octet_length(encode(v))) AS BIGINT) AS max_bytes,
       CAST(count(*) FILTER (WHERE v = '') AS BIGINT) AS empty_values
FROM u GROUP BY TABLA, COLUMNA
