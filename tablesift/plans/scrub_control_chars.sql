-- Job-seeker text columns with control and replacement characters deleted.
SELECT ID_OFERENTE, regexp_replace(TIPO_DOCUMENTO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS TIPO_DOCUMENTO, regexp_replace(NUMERO_DOCUMENTO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS NUMERO_DOCUMENTO, regexp_replace(NOMBRES, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS NOMBRES, regexp_replace(APELLIDOS, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS APELLIDOS, regexp_replace(CORREO_ELECTRONICO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS CORREO_ELECTRONICO, regexp_replace(EMAIL_ALTERNO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS EMAIL_ALTERNO, regexp_replace(TELEFONO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS TELEFONO, regexp_replace(ACEPTA_TERMINOS, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS ACEPTA_TERMINOS, regexp_replace(ESTADO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS ESTADO, regexp_replace(URL_PERFIL, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS URL_PERFIL, regexp_replace(FAX, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS FAX, regexp_replace(OBSERVACIONES, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS OBSERVACIONES, regexp_replace(HOJA_VIDA_XML, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS HOJA_VIDA_XML FROM oferentes
