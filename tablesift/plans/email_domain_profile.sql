-- Rows per e-mail domain in each text e-mail column of the cleansed source tables.
WITH v AS (
  SELECT 'OFERENTES' AS TABLA, 'CORREO_ELECTRONICO' AS COLUMNA, regexp_replace(CORREO_ELECTRONICO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') AS v FROM oferentes
  UNION ALL SELECT 'OFERENTES', 'EMAIL_ALTERNO', regexp_replace(EMAIL_ALTERNO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') FROM oferentes
  UNION ALL SELECT 'VACANTES', 'EMAIL_CONTACTO', regexp_replace(EMAIL_CONTACTO, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFD}]', '', 'g') FROM vacantes
), d AS (
  SELECT TABLA, COLUMNA,
         CASE WHEN contains(v, '@') THEN lower(regexp_replace(regexp_extract(v, '@([^@]*)$', 1), '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END AS dom
  FROM v WHERE v IS NOT NULL
), g AS (
  SELECT TABLA, COLUMNA, CASE WHEN dom <> '' THEN dom END AS dominio, count(*) AS rows FROM d GROUP BY ALL
)
SELECT TABLA, COLUMNA, dominio, CAST(rows AS BIGINT) AS rows,
       rows::DOUBLE / (sum(rows) OVER (PARTITION BY TABLA, COLUMNA))::DOUBLE * 100 AS share
FROM g
