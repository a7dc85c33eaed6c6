-- Latest block outcome of every table named in the logs.
WITH p AS (
  SELECT file, line_no, regexp_replace(regexp_extract(value, 'PROCESANDO \d+/\d+: (.+)$', 1), '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS nombre,
         substr(value, 1, 23) AS ts
  FROM run_log WHERE regexp_matches(value, 'PROCESANDO \d+/\d+: (.+)$')
), owned AS (
  SELECT l.file, l.value, p.line_no AS start
  FROM run_log l ASOF JOIN p ON l.file = p.file AND l.line_no >= p.line_no
), blk AS (
  SELECT file, start,
         CASE WHEN bool_or(contains(value, '[ERROR]')) THEN 'ERROR'
              WHEN bool_or(contains(value, 'TABLA MASIVA:')) THEN 'MASIVA'
              WHEN bool_or(contains(value, 'STATUS: TABLA VAC')) THEN 'VACIA'
              WHEN bool_or(contains(value, 'STATUS: SKIP')) THEN 'SKIP'
              WHEN bool_or(contains(value, 'STATUS: EXITOSO')) THEN 'EXITOSO'
              ELSE 'INCOMPLETO' END AS estado
  FROM owned GROUP BY file, start
), b AS (
  SELECT p.nombre, p.ts, blk.file, blk.start, blk.estado FROM blk JOIN p ON p.file = blk.file AND p.line_no = blk.start
)
SELECT nombre, CAST(runs AS BIGINT) AS runs, estado, file AS last_file, start AS last_line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY nombre ORDER BY ts DESC, file DESC, start DESC) AS rn,
         count(*) OVER (PARTITION BY nombre) AS runs
  FROM b
) WHERE rn = 1
