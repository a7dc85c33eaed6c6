WITH cells AS (
  UNPIVOT (SELECT 'OFERENTES' AS TABLA, TIPO_DOCUMENTO, NUMERO_DOCUMENTO, NOMBRES, APELLIDOS, CORREO_ELECTRONICO, EMAIL_ALTERNO,
                  TELEFONO, ACEPTA_TERMINOS, ESTADO, URL_PERFIL, FAX FROM oferentes)
  ON TIPO_DOCUMENTO, NUMERO_DOCUMENTO, NOMBRES, APELLIDOS, CORREO_ELECTRONICO, EMAIL_ALTERNO, TELEFONO, ACEPTA_TERMINOS, ESTADO,
     URL_PERFIL, FAX INTO NAME COLUMNA VALUE raw
  UNION ALL
  UNPIVOT (SELECT 'VACANTES' AS TABLA, NIT_EMPRESA, CARGO, EMAIL_CONTACTO, ESTADO_VACANTE FROM vacantes)
  ON NIT_EMPRESA, CARGO, EMAIL_CONTACTO, ESTADO_VACANTE INTO NAME COLUMNA VALUE raw),
v AS (
  SELECT TABLA, COLUMNA, regexp_replace(raw, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS valor, count(*) AS filas
  FROM cells GROUP BY ALL),
pairs AS (
  SELECT b.*, c.valor AS candidato, c.filas AS veces
  FROM v b JOIN v c ON b.TABLA = c.TABLA AND b.COLUMNA = c.COLUMNA AND length(b.valor) = length(c.valor)
  WHERE contains(b.valor, '?') AND NOT contains(c.valor, '?') AND len(list_filter(range(1, length(b.valor) + 1), lambda i:
    NOT (b.valor[i] = c.valor[i] OR (b.valor[i] = '?' AND regexp_matches(c.valor[i], '\p{L}') AND unicode(c.valor[i]) > 127)))) = 0)
SELECT TABLA, COLUMNA, valor, filas, count(*) AS candidatos, first(candidato ORDER BY veces DESC, candidato) AS sugerencia
FROM pairs GROUP BY TABLA, COLUMNA, valor, filas
