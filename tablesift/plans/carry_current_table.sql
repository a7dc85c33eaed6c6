-- Empty-table lines named after the latest PROCESANDO line before them in the same file.
WITH e AS (SELECT file, line_no, tipo, nombre, registros FROM (
  SELECT file, line_no,
    CASE WHEN regexp_matches(value, 'PROCESANDO \d+/\d+: (.+)$') THEN 'PROCESANDO'
         WHEN regexp_matches(value, 'TABLA MASIVA: ([^\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) \((\d+) reg\)') THEN 'MASIVA'
         WHEN regexp_matches(value, 'TABLA CON POCOS REGISTROS: ([^\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) \((\d+)\)') THEN 'POCOS'
         WHEN contains(value, 'STATUS: TABLA VAC') THEN 'VACIA' END AS tipo,
    CASE WHEN regexp_matches(value, 'PROCESANDO \d+/\d+: (.+)$') THEN regexp_replace(regexp_extract(value, 'PROCESANDO \d+/\d+: (.+)$', 1), '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
         WHEN regexp_matches(value, 'TABLA MASIVA: ([^\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) \((\d+) reg\)') THEN regexp_extract(value, 'TABLA MASIVA: ([^\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) \((\d+) reg\)', 1)
         WHEN regexp_matches(value, 'TABLA CON POCOS REGISTROS: ([^\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) \((\d+)\)') THEN regexp_extract(value, 'TABLA CON POCOS REGISTROS: ([^\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) \((\d+)\)', 1) END AS nombre,
    CASE WHEN regexp_matches(value, 'PROCESANDO \d+/\d+: (.+)$') THEN NULL
         WHEN regexp_matches(value, 'TABLA MASIVA: ([^\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) \((\d+) reg\)') THEN TRY_CAST(regexp_extract(value, 'TABLA MASIVA: ([^\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) \((\d+) reg\)', 2) AS BIGINT)
         WHEN regexp_matches(value, 'TABLA CON POCOS REGISTROS: ([^\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) \((\d+)\)') THEN TRY_CAST(regexp_extract(value, 'TABLA CON POCOS REGISTROS: ([^\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) \((\d+)\)', 2) AS BIGINT)
         WHEN contains(value, 'STATUS: TABLA VAC') THEN 0 END AS registros
  FROM run_log
) WHERE tipo IS NOT NULL)
SELECT v.file, v.line_no, p.nombre, CAST(0 AS BIGINT) AS registros
FROM (SELECT file, line_no FROM e WHERE tipo = 'VACIA') v
ASOF JOIN (SELECT file, line_no, nombre FROM e WHERE tipo = 'PROCESANDO') p
ON v.file = p.file AND v.line_no > p.line_no
